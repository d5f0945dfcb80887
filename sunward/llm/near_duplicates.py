"""Near-duplicate detection using LSH banding of min-max hashes, with verification on the full shingle sets.

Duplicate groups are the connected components of the similarity graph, so most edges never need to be checked:

1. Exact duplicates are collapsed into one node, and each node is assigned to one bucket per band.
2. Each node that shares a bucket is compared with one pivot, the most central node in its buckets. This connects
   most of a near-duplicate cluster of any size with one comparison per member.
3. A bucket is unresolved if its members did not all join the same pivot. Prefix filtering finds the remaining
   edges among these nodes without an all-pairs comparison. Shingles are ordered by increasing frequency, and two
   nodes are compared only if they share one early enough to reach the threshold (Xiao et al., "Efficient Similarity
   Joins for Near Duplicate Detection", 2008) and are not yet connected. Shared boilerplate sorts last and generates
   no candidates. A parity bitmap of each set prunes most of the remaining pairs before any text is fetched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from sunward.llm.minmax_hash import MinMaxHash, Shingling, min_symmetric_difference
from sunward.llm.texts import sanitize_text, exclude_doc_ids
from sunward.operators.graph import connected_components
from sunward.operators.joins import broadcast_if_small, skew_join
from sunward.operators.ranking import first_per_key
from sunward.session import get_shuffle_partitions
from sunward.sources.scratch import (
    ScratchDirectory,
    materialize,
    materialize_with_aggregates,
    compute_aggregates,
)

_FIRST_PIVOTS = 16
_PIVOT_GROWTH_FACTOR = 16
_NUM_SALTS = 16


@dataclass(frozen=True)
class _PairVerifier:
    """Verifies candidate pairs using the texts (node, text) of the nodes that share a bucket."""

    scratch: ScratchDirectory
    texts: DataFrame
    shingling: Shingling
    percent: int

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the (node, pivot) pairs that meet the similarity threshold.

        The pivot key can be heavily skewed. Its text is joined last, when the rows already include the other
        nodes' texts, so that adaptive query execution sees the true partition sizes and splits skewed ones.
        """
        with_texts = pairs.join(self.texts, "node").join(
            self.texts.toDF("pivot", "pivot_text"), "pivot"
        )
        is_similar = self.shingling.are_similar("text", "pivot_text", self.percent)
        return self.scratch.store(with_texts.where(is_similar).select("node", "pivot"))

    def prefixes(self, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the prefix index (shingle, node, size, reach) and the parity bitmaps (node, parity).

        The index has an entry for each shingle that could be the rarest one a node shares with a similar node.
        `reach` is the largest candidate set size for which the node's more frequent shingles would still suffice.
        """
        node_texts = self.texts.join(nodes, "node", "left_semi")
        shingle_sets = self.scratch.store(
            node_texts.select("node", self.shingling.hashed("text").alias("set"))
        )
        postings = shingle_sets.select(
            "node", size("set.hashes").cast("bigint").alias("size"), "set.hashes"
        )
        postings = postings.select("node", "size", explode("hashes").alias("shingle"))
        shared_shingles = (
            postings.groupBy("shingle")
            .agg(count("*").alias("holders"))
            .where(col("holders") > 1)
        )
        max_overlap = row_number().over(
            Window.partitionBy("node").orderBy(desc("holders"), "shingle")
        )
        entries = (
            skew_join(postings, shared_shingles, "shingle")
            .withColumn("overlap", max_overlap.cast("bigint"))
            .where(100 * col("overlap") >= self.percent * col("size"))
            .withColumn(
                "reach",
                expr(f"overlap * {100 + self.percent} div {self.percent} - size"),
            )
            .select("shingle", "node", "size", "reach")
        )
        return self.scratch.store(entries), shingle_sets.select("node", "set.parity")


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return (bucket, node, members) rows for buckets that contain more than one node."""
    memberships = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        memberships.groupBy("bucket")
        .agg(count("*").alias("members"))
        .where(col("members") > 1)
    )
    return skew_join(memberships, shared_buckets, "bucket")


def _select_bucket_pivots(memberships: DataFrame, centrality: DataFrame) -> DataFrame:
    """Return (node, pivot) pairs matching each node to the most central node in its buckets, excluding self-pairs."""
    sort_key = struct("centrality", col("node").alias("pivot"))
    bucket_pivots = (
        memberships.join(centrality, "node")
        .groupBy("bucket")
        .agg(F.max(sort_key).alias("best"))
    )
    pairs = (
        skew_join(memberships, bucket_pivots, "bucket")
        .groupBy("node")
        .agg(F.max("best")["pivot"].alias("pivot"))
    )
    return pairs.where(col("node") != col("pivot"))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component label `party`, defaulting to the node ID. `components` (node, label) must be unique by node."""
    labelled = skew_join(rows, components.toDF("node", "party"), "node", "left")
    return labelled.withColumn("party", coalesce("party", "node"))


def _components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.toDF("src", "dst"))


def _cross_component_entries(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Return prefix entries whose shingle spans components, with its node counts inside and outside the largest."""
    entries = _with_component(entries, components)
    shingles = (
        entries.groupBy("shingle", "party")
        .agg(count("*").alias("n"))
        .groupBy("shingle")
        .agg(
            F.max(struct("n", "party"))["party"].alias("largest"),
            F.max("n").alias("insiders"),
            (F.sum("n") - F.max("n")).alias("outsiders"),
        )
        .where(col("outsiders") > 0)
    )
    return skew_join(entries, shingles, "shingle").withColumn(
        "is_outsider", col("party") != col("largest")
    )


def _apply_size_filter(entries: DataFrame) -> DataFrame:
    """Drop prefix entries whose size or reach rules out a match with every node that has the same shingle."""
    bounds = entries.groupBy("shingle").agg(
        F.min("size").alias("smallest"), F.max("reach").alias("farthest")
    )
    in_bounds = (col("size") <= col("farthest")) & (col("smallest") <= col("reach"))
    return (
        skew_join(entries, bounds, "shingle").where(in_bounds).select(*entries.columns)
    )


def _candidate_pairs(entries: DataFrame, is_pivot: Column, percent: int) -> DataFrame:
    """Return distinct cross-component (node, pivot) pairs that share a shingle and pass the size and parity filters.

    Each shingle's entries are grouped by size and reach, and a pivot is joined only to compatible groups. This
    also distributes high-frequency shingles across tasks.
    """
    group_cols = ["shingle", "size", "reach", "is_outsider"]
    salted_entries = entries.withColumn("salt", pmod(F.hash("node"), lit(_NUM_SALTS)))
    pivots = entries.where(is_pivot).select(
        "shingle",
        struct("node", "party", "size", "reach", "is_outsider", "parity").alias(
            "pivot"
        ),
    )
    is_compatible = expr(
        "size <= pivot.reach AND pivot.size <= reach AND (is_outsider OR pivot.is_outsider)"
    )
    groups = salted_entries.groupBy(*group_cols).agg(collect_set("salt").alias("salts"))
    salted_pivots = (
        pivots.join(groups, "shingle")
        .where(is_compatible)
        .select(*group_cols, explode("salts").alias("salt"), "pivot")
    )

    min_difference = min_symmetric_difference(col("parity"), col("pivot.parity"))
    passes_parity_filter = (100 + percent) * min_difference <= (100 - percent) * (
        col("size") + col("pivot.size")
    )
    return (
        salted_entries.repartition(
            get_shuffle_partitions(entries.sparkSession), *group_cols, "salt"
        )
        .join(salted_pivots, [*group_cols, "salt"])
        .where((col("party") != col("pivot.party")) & passes_parity_filter)
        .groupBy(
            least("node", "pivot.node").alias("low"),
            greatest("node", "pivot.node").alias("high"),
        )
        .agg(F.min("pivot.node").alias("pivot"))
        .select(expr("if(pivot = low, high, low)").alias("node"), "pivot")
    )


def _resolve_components(
    verifier: _PairVerifier, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return (node, component) rows after checking every candidate cross-component edge among `nodes`.

    Each pass samples pivots for each shingle, compares them with its nodes in other components, and removes their
    entries. A shingle is resolved when only its largest component remains. The pivot count grows geometrically,
    so high-degree nodes are already merged by the time the larger passes run.
    """
    entries, parities = verifier.prefixes(nodes)
    store = verifier.scratch.store
    components = edges
    n_pivots = _FIRST_PIVOTS
    uniform_hash = pmod(xxhash64("node"), lit(1 << 52)) / (1 << 52)
    while True:
        cross_entries = store(
            _cross_component_entries(
                store(_apply_size_filter(entries)), components
            ).join(parities, "node")
        )
        needs_next_pass = col("outsiders") > n_pivots
        is_outside_largest = col("is_outsider")
        is_sampled = (
            uniform_hash
            * when(is_outside_largest, col("outsiders")).otherwise(col("insiders"))
            < n_pivots
        )
        pairs = _candidate_pairs(
            cross_entries,
            is_sampled & (is_outside_largest | needs_next_pass),
            verifier.percent,
        )
        components = _components(components.union(verifier.links(pairs)))
        if not compute_aggregates(cross_entries, left=count_if(needs_next_pass))[
            "left"
        ]:
            return components
        entries = cross_entries.where(needs_next_pass & ~is_sampled).select(
            *entries.columns
        )
        n_pivots *= _PIVOT_GROWTH_FACTOR


def near_duplicate_groups(
    documents: DataFrame,
    percent: int = 75,
    shingling: Shingling = Shingling(),
    hashing: MinMaxHash = MinMaxHash(),
) -> DataFrame:
    """Group near-duplicate documents, returning (doc_id, n_shingles, component_id, kept) for each input row.

    Two documents match if the Jaccard similarity of their shingles is at least `percent`. `component_id` is the
    smallest ID in the connected component, and that document is marked `kept`. There are no false positives; see
    `MinMaxHash` for the false negative rate, and use fewer rows per band for a lower `percent`.

    A null or blank text has no shingles and matches nothing. Rows with the same ID are treated as copies of one
    document. A row with a null ID has no component and is not kept. Empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity threshold must be a percentage above 0.")
    texts = documents.select("doc_id", "text")
    with ScratchDirectory(documents.sparkSession, "near-duplicates") as scratch:
        digest = unhex(sha2(sanitize_text("text"), 256))
        sketched = texts.select(
            "doc_id",
            digest.alias("digest"),
            hashing.sketch("text", shingling).alias("sketch"),
        )
        sketches = scratch.store(sketched.select("doc_id", "digest", "sketch.*"))
        nodes = scratch.store(
            sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
            .groupBy("digest")
            .agg(F.min("doc_id").alias("node"), first("buckets").alias("buckets"))
        )

        memberships = scratch.store(_shared_buckets(nodes))
        centrality = scratch.store(
            memberships.groupBy("node").agg(F.sum("members").alias("centrality"))
        )
        node_texts = texts.toDF("node", "text").join(
            broadcast_if_small(centrality.select("node")), "node", "left_semi"
        )
        verifier = _PairVerifier(
            scratch,
            scratch.store(first_per_key(node_texts, ["node"], ["text"])),
            shingling,
            percent,
        )
        edges = verifier.links(_select_bucket_pivots(memberships, centrality))

        labelled = _with_component(memberships, edges)
        is_unresolved = (F.min("party") != F.max("party")).alias("is_open")
        unresolved = skew_join(
            memberships,
            labelled.groupBy("bucket").agg(is_unresolved).where("is_open"),
            "bucket",
            "left_semi",
        )
        components = _resolve_components(
            verifier, unresolved.select("node").distinct(), edges
        )

        groups = _with_component(nodes.select("digest", "node"), components).select(
            "digest", "party"
        )
        component = when(col("doc_id").isNotNull(), coalesce("party", "doc_id"))
        return materialize(
            skew_join(sketches.drop("buckets"), groups, "digest", "left").select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                coalesce(col("doc_id") == component, lit(False)).alias("kept"),
            )
        )


def keep_one_per_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the documents marked `kept` by `near_duplicate_groups`, deduplicated by ID, with their original schema."""
    ids = groups.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_ids, stats = materialize_with_aggregates(
        ids.where(~col("kept") | (col("rows") > 1)), repeats=count_if("kept")
    )
    unique_docs = exclude_doc_ids(documents, duplicate_ids)
    if not stats["repeats"]:
        return unique_docs
    doc_structs = documents.select("doc_id", struct("*").alias("document"))
    repeated_docs = doc_structs.join(duplicate_ids.where("kept"), "doc_id", "left_semi")
    return unique_docs.union(
        first_per_key(repeated_docs, ["doc_id"], ["document.text"]).select("document.*")
    )
