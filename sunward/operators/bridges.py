"""Count across bridge tables without a join explosion on keys that are hot on both sides.

Both operators first measure the join's fan-out. Up to a small threshold they simply join and count;
above it they handle each group's highest-fan-out member, called its anchor, separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, max_by, struct

from sunward.functions.logic import all_not_null
from sunward.operators.joins import skew_join
from sunward.sources.scratch import materialize

_FAN_OUT_THRESHOLD = 32


def _non_null_pairs(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    return df.toDF(first_col, second_col).where(all_not_null(first_col, second_col))


def _count_fan_out(pairs: DataFrame, key: str) -> DataFrame:
    return pairs.groupBy(key).agg(count("*").alias("width"))


def _is_low_fan_out(fan_outs: DataFrame, max_fan_out: int) -> bool:
    return fan_outs.where(col("width") > max_fan_out).isEmpty()


def count_items_reaching_targets(
    labels: DataFrame,
    links: DataFrame,
    targets: DataFrame,
    max_fan_out: int = _FAN_OUT_THRESHOLD,
) -> DataFrame:
    """Return (label, target, n_items) rows counting each label's distinct items that link to a target.

    The inputs are (item, label), (item, via) and (via, target) pairs; nulls and duplicates are ignored.
    An item's anchor is its `via` key with the most targets. Items are pre-aggregated per anchor before the
    join to targets, and their other `via` keys contribute only the targets that the anchor lacks.
    """
    targets = materialize(_non_null_pairs(targets, "via", "target").distinct())
    fan_outs = _count_fan_out(targets, "via")
    paths = skew_join(
        _non_null_pairs(links, "item", "via"),
        _non_null_pairs(labels, "item", "label").distinct(),
        "item",
    )
    n_items = count_distinct("item").alias("n_items")
    if _is_low_fan_out(fan_outs, max_fan_out):
        return paths.join(targets, "via").groupBy("label", "target").agg(n_items)

    paths = materialize(skew_join(paths, fan_outs, "via").distinct())
    anchors = materialize(
        paths.groupBy("item", "label").agg(
            max_by("via", struct("width", "via")).alias("anchor")
        )
    )
    anchor_targets = targets.withColumnRenamed("via", "anchor")
    anchor_counts = (
        anchors.groupBy("anchor", "label")
        .agg(count("*").alias("n_items"))
        .join(anchor_targets, "anchor")
    )
    non_anchor_counts = (
        paths.join(anchors, ["item", "label"])
        .where(col("via") != col("anchor"))
        .join(targets, "via")
        .join(anchor_targets, ["anchor", "target"], "left_anti")
        .groupBy("label", "target")
        .agg(n_items)
    )
    partial_counts = anchor_counts.drop("anchor").unionByName(non_anchor_counts)
    return partial_counts.groupBy("label", "target").agg(
        F.sum("n_items").alias("n_items")
    )


def find_collisions(
    labels: DataFrame, links: DataFrame, max_fan_out: int = _FAN_OUT_THRESHOLD
) -> DataFrame:
    """Return (via, label, n_items, first_item) rows for `via` keys shared by multiple items with the same label.

    The inputs are (item, label) and (item, via) pairs; nulls and duplicates are ignored. A label's anchor
    is its item with the most labels. A collision needs at least two items, so candidates are generated
    from the non-anchor items, and the anchor is only checked against those with a semi join.
    """
    labels = materialize(_non_null_pairs(labels, "item", "label").distinct())
    links = _non_null_pairs(links, "item", "via")
    fan_outs = _count_fan_out(labels, "item")
    if _is_low_fan_out(fan_outs, max_fan_out):
        shared_labels = _count_fan_out(labels, "label").where(col("width") > 1)
        labelled_links = skew_join(labels, shared_labels, "label", "left_semi").join(
            links, "item"
        )
    else:
        shared_labels = (
            skew_join(labels, fan_outs, "item")
            .groupBy("label")
            .agg(
                max_by("item", struct("width", "item")).alias("anchor"),
                count("*").alias("n_bearers"),
            )
            .where(col("n_bearers") > 1)
        )
        non_anchors = skew_join(labels, shared_labels, "label").where(
            col("item") != col("anchor")
        )
        non_anchor_links = materialize(
            non_anchors.join(links, "item").select("via", "label", "item", "anchor")
        )
        candidates = non_anchor_links.select(
            "via", "label", col("anchor").alias("item")
        )
        anchor_links = skew_join(
            candidates, links.distinct(), ["item", "via"], "left_semi"
        )
        labelled_links = non_anchor_links.drop("anchor").unionByName(anchor_links)
    return (
        labelled_links.groupBy("via", "label")
        .agg(count_distinct("item").alias("n_items"), F.min("item").alias("first_item"))
        .where(col("n_items") > 1)
    )
