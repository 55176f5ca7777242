"""Mix data sources using weights that vary over the course of training.

A schedule is a piecewise linear function given by a source's weights at evenly spaced points from the start
of training (0) to the end (1). Its integral determines the source's share of the mix, and its cumulative
integral the number of words required up to any point. Each source's documents are shuffled with a seed, in the
same order every epoch, and each is positioned where the required word count reaches the document's midpoint.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    element_at,
    get,
    greatest,
    least,
    lit,
    nullif,
    posexplode,
    row_number,
    shiftrightunsigned,
    size,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from roadpace import workspace
from roadpace.llm.words import word_count
from roadpace.operators.ordering import with_rank

Schedule = Sequence[float]
Schedules = Mapping[str | None, Schedule] | Sequence[Schedule]

_ROWS_PER_BLOCK = 50_000
_MIN_BLOCKS = 1024
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def plan_mix(
    documents: DataFrame,
    schedules: Schedules,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document (`doc_id`, `source`, `text`) is used in training.

    `schedules` maps sources to schedules, and unlisted sources get zero weight. If it is a list, its entries
    are assigned round-robin to the sources in code point order, nulls last. The word budget is `share` of all
    words, allocated by mean weight. Each target is capped at `max_epochs` times the source's size, and the
    excess is redistributed to the other sources. Documents are never split, so a source misses its target by
    at most half a document. Returns `doc_id`, `source`, `size` (words), `source_size`, `target`, `taken`
    (words, including repeats) and `positions` (one per copy), sorted by first position with unused rows last.

    A null source is treated as a separate source. Texts without words have size 0 and are never sampled.
    Duplicate rows and null ids are treated as ordinary documents. Other columns are ignored, and empty input
    gives empty output.
    """
    sized_df = workspace.spool(
        documents.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    positioned_df = _with_positions(sized_df, schedules, share, max_epochs, seed)
    sampled_words = (col("size") * size("positions")).alias("taken")
    plan_df = positioned_df.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        sampled_words,
        "positions",
        "draw",
    )
    return plan_df.orderBy(get("positions", 0).asc_nulls_last(), "doc_id", "draw").drop(
        "draw"
    )


def mix(
    documents: DataFrame,
    schedules: Schedules,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the rows sampled by `plan_mix` with all their columns, one row per copy, sorted by position.

    The result is range-partitioned, so output files follow the curriculum order when sorted by file name.
    """
    return _build_sorted_copies(documents, schedules, share, max_epochs, seed).select(
        "row.*"
    )


def mix_with_positions(
    documents: DataFrame,
    schedules: Schedules,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Like `mix`, but store the curriculum order in columns so that it survives any shuffle or file layout.

    `copy` is a zero-based id that distinguishes a row's copies, and `position` is the copy's point in training.
    Existing columns with these names are replaced.
    """
    copies = _build_sorted_copies(
        documents.drop("copy", "position"), schedules, share, max_epochs, seed
    )
    return copies.select(
        "row.*",
        (col("copy") * max_epochs + col("epoch")).cast("long").alias("copy"),
        "position",
    )


def _build_sorted_copies(
    documents: DataFrame, schedules: Schedules, share: float, max_epochs: int, seed: int
) -> DataFrame:
    sized_df = documents.select(
        "doc_id",
        "source",
        word_count(col("text")).alias("size"),
        struct("*").alias("row"),
    )
    positioned_df = _with_positions(sized_df, schedules, share, max_epochs, seed)
    copies = positioned_df.select(
        "row", "doc_id", "copy", posexplode("positions").alias("epoch", "position")
    )
    return copies.orderBy("position", "doc_id")


def _with_shuffle_keys(sized_df: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Add the pseudorandom sort key `draw`, and return the result with its row count.

    Duplicate ids are salted with their copy number, so that a heavily repeated id does not cause skew.
    """
    id_counts = sized_df.groupBy("doc_id").count()
    n_rows, has_duplicates = id_counts.agg(
        coalesce(F.sum("count"), lit(0)), bool_or(col("count") > 1)
    ).first()
    numbered_df = (
        _with_copy_numbers(sized_df)
        if has_duplicates
        else sized_df.withColumn("copy", lit(0))
    )
    shuffle_key = xxhash64(lit(seed), "doc_id", nullif(col("copy"), lit(0)))
    return numbered_df.withColumn("draw", shiftrightunsigned(shuffle_key, 1)), n_rows


def _with_copy_numbers(sized_df: DataFrame) -> DataFrame:
    """Add a zero-based `copy` number among rows with the same id, source and size, in input partition order."""
    rows = workspace.spool(
        sized_df.withColumns(
            {"kind": xxhash64("doc_id", "source", "size"), "part": spark_partition_id()}
        )
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("kind").orderBy("part").rowsBetween(*_PRECEDING_ROWS)
    )
    partition_offsets = (
        rows.groupBy("kind", "part")
        .count()
        .select("kind", "part", coalesce(preceding_count, lit(0)).alias("first"))
    )
    index_in_partition = (
        row_number().over(Window.partitionBy("kind", "part").orderBy("first")) - 1
    )
    numbered_df = rows.join(partition_offsets, ["kind", "part"]).select(
        *sized_df.columns, (col("first") + index_in_partition).alias("copy")
    )
    return workspace.spool(numbered_df)


def _with_positions(
    sized_df: DataFrame, schedules: Schedules, share: float, max_epochs: int, seed: int
) -> DataFrame:
    """Add `positions`. Cumulative sizes are computed per block of the shuffled order, so no task holds a whole source."""
    keyed_df, n_rows = _with_shuffle_keys(sized_df, seed)
    n_blocks = max(_MIN_BLOCKS, n_rows // _ROWS_PER_BLOCK)
    rows = keyed_df.withColumns(
        {
            "source_key": coalesce(
                concat(lit("0"), col("source").cast("string")), lit("1")
            ),
            "block": call_function("div", col("draw"), lit(2**63 // n_blocks)),
        }
    )
    block_sizes = workspace.spool(
        rows.groupBy("source_key", "block").agg(F.sum("size").alias("block_size"))
    )
    source_sizes = block_sizes.groupBy("source_key").agg(
        F.sum("block_size").alias("source_size")
    )
    targets = _with_targets(
        workspace.spool(_with_schedules(source_sizes, schedules)), share, max_epochs
    )

    source_window = (
        Window.partitionBy("source_key").orderBy("block").rowsBetween(*_PRECEDING_ROWS)
    )
    block_offsets = block_sizes.withColumn(
        "block_start", F.sum("block_size").over(source_window)
    ).join(targets, "source_key")
    block_window = (
        Window.partitionBy("source_key", "block")
        .orderBy("draw", "doc_id", "size")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    word_offset = coalesce("block_start", lit(0)) + coalesce(
        F.sum("size").over(block_window), lit(0)
    )
    midpoint_df = rows.join(block_offsets, ["source_key", "block"]).withColumn(
        "middle", word_offset + col("size") / 2
    )

    epoch_midpoints = array(
        *[col("middle") + epoch * col("source_size") for epoch in range(max_epochs)]
    )
    sampled_midpoints = F.filter(
        epoch_midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    return midpoint_df.withColumn(
        "positions",
        transform(
            sampled_midpoints,
            lambda midpoint: _schedule_quantile(midpoint / col("target")),
        ),
    )


def _with_schedules(sources: DataFrame, schedules: Schedules) -> DataFrame:
    """Add each source's schedule `knots`, their cumulative integral `areas` and the mean `weight`."""
    spark = sources.sparkSession
    schedule_schema = "knots array<double>, areas array<double>, weight double"
    if isinstance(schedules, Mapping):
        named_rows = [
            ("1" if name is None else f"0{name}", *_integrate_schedule(knots))
            for name, knots in schedules.items()
        ]
        schedules_df = workspace.create_local_df(
            spark, named_rows, f"source_key string, {schedule_schema}"
        )
        return sources.join(broadcast(schedules_df), "source_key", "left").fillna(
            {"weight": 0.0}
        )
    indexed_rows = [
        (index, *_integrate_schedule(knots)) for index, knots in enumerate(schedules)
    ]
    schedules_df = workspace.create_local_df(
        spark, indexed_rows, f"turn long, {schedule_schema}"
    )
    ranked_df = with_rank(
        sources.withColumn("everything", lit(0)), ["everything"], ["source_key"], "rank"
    )
    assignments = ranked_df.select(
        "source_key", "source_size", (col("rank") % len(schedules)).alias("turn")
    )
    return assignments.join(broadcast(schedules_df), "turn").drop("turn")


def _integrate_schedule(schedule: Schedule) -> tuple[list[float], list[float], float]:
    if not schedule or min(schedule) < 0:
        raise ValueError("a schedule needs at least one weight, and none below 0")
    knots = [float(weight) for weight in schedule] * (2 if len(schedule) == 1 else 1)
    areas = [0.0, *accumulate((left + right) / 2 for left, right in pairwise(knots))]
    return knots, areas, areas[-1] / (len(knots) - 1)


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    cap = (col("source_size") * max_epochs).cast("double")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * share - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight * (1 + 1e-12)
        ):
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = remaining_budget / uncapped_weight


def _schedule_quantile(fraction: Column) -> Column:
    """Evaluate the schedule's inverse CDF at `fraction` by finding the linear segment and solving a quadratic."""
    knots, areas = col("knots"), col("areas")
    target_area = fraction * element_at(areas, -1)
    segment = (
        least(size(F.filter(areas, lambda area: area <= target_area)), size(knots) - 1)
        - 1
    )
    remaining_area = target_area - areas[segment]
    left = knots[segment]
    right = knots[segment + 1]
    weight_at_quantile = sqrt(
        greatest(left * left + 2 * (right - left) * remaining_area, lit(0.0))
    )
    return (
        segment
        + coalesce(try_divide(2 * remaining_area, left + weight_at_quantile), lit(0.0))
    ) / (size(knots) - 1)
