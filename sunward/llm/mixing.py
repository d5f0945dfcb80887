"""Mix sources to target weights with proportionate-fair (Pfair) scheduling, using only built-in Spark functions.

Block `j` of a source with weight `w` is released at slot floor(j / w) and is due before slot ceil((j + 1) / w).
Each slot is assigned to the released block with the earliest deadline. The weights sum to 1, so every deadline
is met, and after any number of slots each source is less than one block away from its exact share (Baruah et al.,
"Proportionate Progress", 1996).

Slots are partitioned into cycles that are scheduled in parallel, with the same result as a sequential pass.
This requires each lane (scheduling queue) to have a turn (a one-slot job) at least about once per cycle. Sources
whose weights are too low for that share one lane, whose turns are assigned to their blocks in deadline order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrays_zip,
    avg,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from sunward.operators.joins import broadcast_if_small
from sunward.operators.prefix_sums import exclusive_prefix_sum
from sunward.session import get_shuffle_partitions
from sunward.sources.scratch import (
    materialize,
    materialize_with_aggregates,
    compute_aggregates,
)

_BLOCKS_PER_STEP = 1 << 16
_SLOTS_PER_WORD = 63
_TURNS_PER_STEP = 64


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` through a one-element array so that `value` is evaluated once rather than per reference."""
    return transform(array(value), func)[0]


def _explode_range(rows: DataFrame, key: str, last: Column, name: str) -> DataFrame:
    """Explode each row over the range 0 to `last` inclusive, distributing long ranges across tasks."""
    chunks = rows.withColumn(
        "first", explode(sequence(lit(0), last, lit(_BLOCKS_PER_STEP)))
    )
    index = explode(
        sequence("first", least(last, col("first") + (_BLOCKS_PER_STEP - 1)))
    )
    return chunks.repartition(
        get_shuffle_partitions(rows.sparkSession), key, "first"
    ).withColumn(name, index)


def weights_from_mapping(
    spark: SparkSession, weights: Mapping[str | None, float]
) -> DataFrame:
    """Create a DataFrame of (source, weight) rows from a mapping."""
    rows = [
        struct(lit(source).cast("string"), lit(float(weight)))
        for source, weight in weights.items()
    ]
    return spark.range(1).select(
        inline(array(*rows).cast("array<struct<source:string,weight:double>>"))
    )


def damped_weights(documents: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Return (source, weight) rows that downweight dominant sources.

    Up to the mean source size, weight is proportional to document count, so small sources are not exhausted
    early, which would truncate the mix. Above the mean, weight grows as size raised to `exponent`.
    """
    sizes = documents.groupBy("source").agg(count("*").alias("size"))
    sizes, stats = materialize_with_aggregates(sizes, mean=avg("size"))
    relative_size = col("size") / lit(stats["mean"] or 1.0)
    return sizes.select(
        "source", least(relative_size, F.pow(relative_size, exponent)).alias("weight")
    )


def _assign_lanes(
    block_counts: DataFrame, weights: DataFrame, resolution: int
) -> tuple[DataFrame, bool]:
    """Return the weighted sources with `weight`, `quota` (slots per cycle) and `lane`, and whether any quota is below 1.

    Lanes are the units of scheduling. Sources with a quota below 1 share lane 1. If their quotas sum to less
    than 1, the lowest-weight remaining source joins them. This gives at most `resolution` lanes, regardless of
    the number of sources.
    """
    weight = col("weight").try_cast("decimal(28,12)")
    valid_weights = (
        weights.where(weight > 0)
        .groupBy(struct("source").alias("key"))
        .agg(F.max(weight).alias("weight"))
    )
    sources, stats = materialize_with_aggregates(
        block_counts.join(valid_weights, "key"), total=F.sum("weight").cast("double")
    )
    quota = (
        col("weight").cast("double") * resolution / lit(stats["total"] or 1.0)
    ).cast("decimal(28,12)")
    quotas = sources.withColumn("quota", quota)
    low_weight = quotas.where(col("quota") < 1).withColumn("lane", lit(1))
    low_weight_quota = compute_aggregates(low_weight, parts=F.sum("quota"))["parts"]
    lane_id = row_number().over(Window.orderBy("quota", "key")) + int(
        (low_weight_quota or 0) >= 1
    )
    return (
        quotas.where(col("quota") >= 1).withColumn("lane", lane_id).union(low_weight),
        low_weight_quota is not None,
    )


def _shared_lane_positions(lane_sources: DataFrame, epochs: int) -> DataFrame:
    """Return (key, block, place) rows giving each block's position in a shared lane, ordered by deadline.

    Each source also gets a sentinel block after its last one, which marks when the source is exhausted.
    """
    blocks = (
        _explode_range(lane_sources, "key", col("n_blocks") * epochs, "block")
        .select("key", "weight", "block")
        .withColumn("due", (col("block") + 1) / col("weight").cast("double"))
    )
    ranked = exclusive_prefix_sum(blocks, [], ["due", "weight", "key"], lit(1), "place")
    return materialize(ranked.select("key", "block", "place"))


def _build_turns(lanes: DataFrame, total_weight: Column, epochs: int) -> DataFrame:
    """Return one turn (deadline, lane, place, release) per block, including each source's sentinel block."""

    def to_fixed_point(weight: Column) -> Column:
        return (weight * 10**12).cast("decimal(38,0)")

    shares = lanes.groupBy("lane").agg(
        to_fixed_point(F.sum("weight")).alias("share"),
        F.sum(col("n_blocks") * epochs + 1).alias("n_turns"),
    )
    position = col("place")
    share = col("share")
    total = to_fixed_point(total_weight)
    return _explode_range(shares, "lane", col("n_turns") - 1, "place").select(
        _integer_divide((position + 1) * total + share - 1, share).alias("deadline"),
        "lane",
        "place",
        _integer_divide(position * total, share).alias("release"),
    )


def _compute_backlogs(turns: DataFrame) -> DataFrame:
    """Return (cycle, busy_until): the slot by which turns released in earlier cycles would finish on their own.

    The result is independent of turn order, so a single task can accumulate it from two aggregates per cycle.
    """
    cycles = turns.groupBy("cycle").agg(
        sort_array(collect_list("turn.release"), asc=False).alias("releases")
    )
    standalone_finish = array_max(
        transform("releases", lambda release, n_later: release + n_later + 1)
    )
    preceding_window = Window.orderBy("cycle").rowsBetween(
        Window.unboundedPreceding, -1
    )
    idle_slots = F.max(col("done_alone") - col("n_turns") - col("n_earlier")).over(
        preceding_window
    )
    return (
        cycles.select(
            "cycle",
            F.size("releases").alias("n_turns"),
            standalone_finish.alias("done_alone"),
        )
        .withColumn("n_earlier", zeroifnull(F.sum("n_turns").over(preceding_window)))
        .select(
            "cycle", (col("n_earlier") + zeroifnull(idle_slots)).alias("busy_until")
        )
    )


def _first_free_slots(
    turns: Column, earliest_slot: Callable[[Column], Column], n_slots: int
) -> Column:
    """Assign each turn, in order, the first free slot at or after its `earliest_slot`, or null if none is left.

    For turns sorted by deadline, this is equivalent to earliest-deadline-first scheduling, but the cost does
    not grow with the number of lanes. Free slots are tracked in a bitmap of at least `n_slots` bits.
    """
    empty_slots = array().cast("array<bigint>")

    def make_state(bitmap: Column, slots: Column) -> Column:
        return struct(bitmap.alias("free"), slots.alias("slots"))

    def allocate_slot(state: Column, start: Column) -> Column:
        bitmap = state["free"]
        start_word = _integer_divide(start, _SLOTS_PER_WORD).cast("int")
        start_mask = call_function(
            "shiftleft", lit(-1).cast("bigint"), (start % _SLOTS_PER_WORD).cast("int")
        )
        start_bits = get(bitmap, start_word).bitwiseAND(start_mask)
        next_word = (
            array_position(
                transform(
                    bitmap, lambda bits, index: (index > start_word) & (bits != 0)
                ),
                True,
            )
            - 1
        )

        def allocate_in_word(word: Column) -> Column:
            free_bits = when(word == start_word, start_bits).otherwise(
                get(bitmap, word)
            )
            lowest_bit = free_bits.bitwiseAND(-free_bits)
            updated = transform(
                bitmap,
                lambda bits, index: when(index == word, bits - lowest_bit).otherwise(
                    bits
                ),
            )
            slot = word.cast("bigint") * _SLOTS_PER_WORD + bit_count(lowest_bit - 1)
            return make_state(updated, concat(state["slots"], array(slot)))

        return _evaluate_once(
            when(start_bits != 0, start_word).otherwise(next_word.cast("int")),
            allocate_in_word,
        )

    # Appending copies the array, so accumulate slots in small batches.
    def allocate_batch(state: Column, batch_start: Column) -> Column:
        return aggregate(
            transform(F.slice(turns, batch_start, _TURNS_PER_STEP), earliest_slot),
            make_state(state["free"], empty_slots),
            allocate_slot,
            lambda batch_state: make_state(
                batch_state["free"], concat(state["slots"], batch_state["slots"])
            ),
        )

    initial_bitmap = array_repeat(
        lit((1 << _SLOTS_PER_WORD) - 1), n_slots // _SLOTS_PER_WORD + 1
    )
    batch_starts = sequence(lit(1), F.size(turns), lit(_TURNS_PER_STEP))
    return aggregate(
        batch_starts, make_state(initial_bitmap, empty_slots), allocate_batch
    )["slots"]


def _assign_slots(turns: DataFrame, length: int) -> DataFrame:
    """Assign a `slot` to each turn, in cycles of `length` slots. Every lane's weight must be at least 1 / `length`.

    Each cycle replays the previous one. Turns released before that are all due by the end of the replay, so they
    precede any turn that can extend past it. Only the number of slots they occupy matters, not their order.
    """
    cycle = col("cycle")
    released = turns.select(
        _integer_divide(col("release"), length).alias("cycle"),
        struct("*").alias("turn"),
    )
    cycles = (
        released.unionByName(_compute_backlogs(released), allowMissingColumns=True)
        .withColumn("cycle", explode(array(cycle, cycle + 1)))
        .repartition(get_shuffle_partitions(turns.sparkSession), "cycle")
        .groupBy("cycle")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            F.min("busy_until").alias("busy_until"),
        )
    )
    replay_start = (cycle - 1) * length
    offsets = _first_free_slots(
        col("turns"),
        lambda turn: greatest(turn["release"], "busy_until") - replay_start,
        2 * length,
    )
    return (
        cycles.select(
            "cycle", inline(arrays_zip("turns", offsets)).alias("turn", "offset")
        )
        .where(col("offset").between(length, 2 * length - 1))
        .select("turn.*", (replay_start + col("offset")).alias("slot"))
    )


def _with_slots(
    blocks: DataFrame, turns: DataFrame, shared_positions: DataFrame | None
) -> DataFrame:
    """Join rows with (key, lane, block) to their turns, adding `release`, `deadline` and `slot`."""
    if shared_positions is None:
        positioned = blocks.withColumn("place", col("block"))
    else:
        positioned = blocks.join(shared_positions, ["key", "block"], "left").withColumn(
            "place", coalesce("place", "block")
        )
    return positioned.join(turns, ["lane", "place"], "left")


def schedule_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    block_size: int = 1,
    epochs: int = 1,
    resolution: int = 3600,
    seed: int = 0,
) -> DataFrame:
    """Return the schedule (doc_id, source, weight, epoch, block, release, deadline, slot, in_mix) for all documents.

    Each source is shuffled using `seed` and split into blocks of `block_size`, measured in documents or in units
    of `size`, such as tokens; a document belongs to the block in which it starts. `weights` has rows (source,
    weight). Weights are rounded to twelve decimal places and normalized over the sources that have documents;
    the output `weight` is the normalized value. Sources with a weight below 1 / `resolution` share a lane in
    proportion to their weights. Their release, deadline and one-block bound apply to that lane as a whole.

    The mix ends at the first slot whose source is exhausted after `epochs` passes. Documents that would come
    later have `in_mix` set to false; repeats (`epoch` above 0) are returned only if they are in the mix.

    Null sources and IDs are treated as ordinary values, and a null or negative size counts as 0. Rows with the
    same ID and source form one document with their sizes summed. Deadline ties are broken by lower weight, then
    by source name. Documents of a source without a positive weight have no slot. Empty input returns no rows.
    """
    doc_size = greatest(lit(1) if size is None else size.cast("bigint"), lit(0))
    rows = materialize(
        documents.groupBy("doc_id", "source").agg(F.sum(doc_size).alias("amount"))
    )
    # Wrap the source in a struct to make the join key null-safe.
    rows = rows.withColumns(
        {"key": struct("source"), "lot": xxhash64("doc_id", lit(seed))}
    ).drop("source")
    n_blocks = greatest(
        _integer_divide(F.sum("amount") + (block_size - 1), block_size), lit(1)
    )
    lanes, has_low_weight = _assign_lanes(
        rows.groupBy("key").agg(n_blocks.alias("n_blocks")), weights, resolution
    )
    lanes, stats = materialize_with_aggregates(lanes, total=F.sum("weight"))
    total_weight = lit(stats["total"] or 1)
    # The extra slot allows for a quota that was rounded up to 1.
    turns = materialize(
        _assign_slots(_build_turns(lanes, total_weight, epochs), resolution + 1)
    )
    shared_positions = (
        _shared_lane_positions(lanes.where(col("lane") == 1), epochs)
        if has_low_weight
        else None
    )

    weight = col("weight").cast("double") / total_weight.cast("double")
    sources = lanes.select("key", "lane", "n_blocks", weight.alias("weight"))
    sentinel_blocks = _with_slots(
        sources.withColumn("block", col("n_blocks") * epochs), turns, shared_positions
    )
    end_slot = compute_aggregates(sentinel_blocks, slot=F.min("slot"))["slot"] or 0

    block_in_epoch = least(
        _integer_divide(col("before"), block_size), col("n_blocks") - 1
    )
    blocks = (
        exclusive_prefix_sum(rows, ["key"], ["lot", "doc_id"], col("amount"), "before")
        .join(broadcast_if_small(sources), "key", "left")
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .withColumn("block", col("epoch") * col("n_blocks") + block_in_epoch)
    )
    scheduled = _with_slots(blocks, turns, shared_positions).select(
        "doc_id",
        "key.source",
        "weight",
        "epoch",
        "block",
        "release",
        "deadline",
        "slot",
        coalesce(col("slot") < end_slot, lit(False)).alias("in_mix"),
    )
    return scheduled.where(col("in_mix") | (col("epoch") == 0))


def apply_mix_schedule(documents: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the documents in the mix with their original schema, sorted by slot within and across partitions."""
    join_key = struct("doc_id", "source").alias("key")
    slots = broadcast_if_small(schedule.where("in_mix").select(join_key, "slot"))
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    slots_per_partition = (
        compute_aggregates(slots, last=F.max("slot"))["last"] or 0
    ) // n_partitions + 1
    return (
        documents.select(join_key, struct("*").alias("document"))
        .join(slots, "key")
        .repartitionById(
            n_partitions, _integer_divide(col("slot"), slots_per_partition).cast("int")
        )
        .sortWithinPartitions("slot", "key")
        .select("document.*")
    )
