WITH RECURSIVE below(ancestor_geo_id, descendant_geo_id, depth) USING KEY (ancestor_geo_id, descendant_geo_id) AS (
    SELECT DISTINCT geo_id, related_geo_id, 1 FROM geo_relationships WHERE geo_id <> related_geo_id
    UNION ALL
    SELECT DISTINCT b.ancestor_geo_id, e.related_geo_id, b.depth + 1
    FROM below b
    JOIN geo_relationships e ON e.geo_id = b.descendant_geo_id AND e.related_geo_id <> b.ancestor_geo_id
    ANTI JOIN recurring.below k ON k.ancestor_geo_id = b.ancestor_geo_id AND k.descendant_geo_id = e.related_geo_id
)
SELECT * FROM below
