"""Interleave sources in target proportions using Pfair scheduling (Baruah et al., 1996).

Each source is randomly ordered and split into fixed-size blocks. Block j of a source with weight w is released
at slot floor(j / w) and is due before slot ceil((j + 1) / w). Each slot is assigned the released block with the
earliest deadline, so after any number of slots, every source is less than one block away from its target share.

Sources of equal weight have the same releases and deadlines. They are grouped into a *lane*, which is scheduled as one
source with their combined weight. Its slots are assigned to them round-robin, which only narrows each block's window.
The number of lanes stays small regardless of the number of sources, and integer weights make the schedule periodic.
Only one period is computed; executors derive each document's position from its rank within its source and the source's
index within its lane (``seat``).
"""

import heapq
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from math import gcd, isfinite, lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    log,
    row_number,
    when,
)

from outfall.llm.columns import hash_fraction
from outfall.operators.skew import repartition_for_parallelism
from outfall.session import get_shuffle_partition_count
from outfall.sources.scratch import Scratch

SourceWeights = Mapping[str | None, float] | DataFrame
"""A mapping from source to weight, or a DataFrame of any size with ``source`` and ``weight`` columns."""

PLACEMENT_COLUMNS = [
    "position",
    "slot",
    "block",
    "release",
    "deadline",
    "weight",
    "epoch",
]

EPOCHS_PER_RUN = 10_000
"""Documents repeated more often than this have their positions computed across multiple tasks."""

_SLICES_PER_TASK = 8
_SCHEDULE_SCHEMA = pa.schema({"lane": pa.int64(), "offsets": pa.list_(pa.int64())})
# Encode the source as a non-null join key.
_SOURCE_NAME_EXPR = "coalesce('=' || source, '') AS name"


def temperature_weights(documents: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Weight each ``source`` by its document count raised to ``exponent``: 1 is proportional, 0 is uniform."""
    return documents.groupBy("source").agg(
        F.pow(count("*"), lit(exponent)).alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: SourceWeights,
    *,
    block_documents: int = 4,
    slots: int | None = None,
    resolution: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Interleave documents into a training order in which every prefix matches the target source proportions.

    Returns one row per ``position``, numbered consecutively from 0, with the document's columns, its ``block`` index,
    the block's ``slot``, ``release`` and ``deadline``, the source's normalised ``weight``, and the ``epoch`` (the
    document's number of earlier occurrences). Input columns with these names are replaced. Exhausted sources restart
    from the beginning. The output ends once every document has appeared, or after ``slots`` blocks if specified.

    Weights are relative and are quantised to multiples of ``1 / resolution`` unless a smaller denominator is exact.
    Weights that differ by less than one such step and less than 1% may be treated as equal. A null source is a regular
    source with the weight key ``None``. Sources with no positive weight or no documents are excluded, and duplicate
    weight entries resolve to the maximum. Text is not inspected, and duplicate rows are treated as separate documents.
    """
    if block_documents < 1:
        raise ValueError("blocks must hold a document")
    spark = documents.sparkSession
    scratch = Scratch(documents.sparkSession)
    sliced_df = _assign_random_slices(
        documents.drop(*PLACEMENT_COLUMNS).selectExpr(
            "struct(*) AS row", _SOURCE_NAME_EXPR
        ),
        "row.doc_id",
        seed,
    )
    offsets_df = scratch.save(_compute_slice_offsets(sliced_df, "name"))
    sizes_df = offsets_df.filter("shift = 0").select("name", "size")
    sources_df = scratch.save(
        _assign_lanes(
            scratch.save(
                _build_weight_table(spark, weights).join(sizes_df, "name", "left")
            ),
            resolution,
        )
    )

    last_block_expr = (
        f"max(struct((size - 1) DIV {block_documents} AS block, seat)) AS last"
    )
    agg_exprs = [
        "count(*) AS seats",
        "(min(weight) + max(weight)) / 2 AS weight",
        "min(size) AS smallest",
        last_block_expr,
    ]
    lanes = sorted(
        sources_df.groupBy("lane").agg(*map(expr, agg_exprs)).collect(), reverse=True
    )
    quotas = compute_integer_quotas(
        [lane.seats * lane.weight for lane in lanes], resolution
    )
    schedule = list(zip(lanes, build_pfair_schedule(quotas)))
    period = max(1, sum(quotas))
    if slots is None:
        last_blocks = [
            (
                lane_slots,
                *divmod(lane.last.block * lane.seats + lane.last.seat, len(lane_slots)),
            )
            for lane, lane_slots in schedule
        ]
        slots = max(
            (
                period_index * period + lane_slots[slot_index] + 1
                for lane_slots, period_index, slot_index in last_blocks
            ),
            default=0,
        )
    slot_counts = [
        slots // period * len(lane_slots) + bisect_left(lane_slots, slots % period)
        for _, lane_slots in schedule
    ]

    # Small enough to broadcast: both tables have one row per lane, and the schedule has one offset per slot in a period.
    lane_allocations = [
        (lane.lane, lane.seats, quota, slot_count)
        for lane, quota, slot_count in zip(lanes, quotas, slot_counts)
    ]
    sources_df = sources_df.join(
        broadcast(
            _create_integer_df(
                spark, lane_allocations, "lane", "seats", "quota", "turns"
            )
        ),
        "lane",
    )
    schedule_rows = [
        {"lane": lane.lane, "offsets": lane_slots} for lane, lane_slots in schedule
    ]
    schedule_df = broadcast(
        spark.createDataFrame(pa.Table.from_pylist(schedule_rows, _SCHEDULE_SCHEMA))
    )

    ranked_df = _rank_within_groups(
        sliced_df,
        offsets_df.join(sources_df.drop("size", "weight"), "name"),
        "name",
        "row.doc_id",
    )
    ranked_df = ranked_df.withColumn(
        "draws", expr(f"(turns - seat + seats - 1) DIV seats * {block_documents}")
    )
    epochs = (
        slot_count * block_documents / lane.seats / lane.smallest
        for lane, slot_count in zip(lanes, slot_counts)
    )
    return _assign_slots(
        _generate_draws(ranked_df, max(epochs, default=0)),
        schedule_df,
        period,
        block_documents,
    )


def compute_integer_quotas(weights: Sequence[float], resolution: int) -> list[int]:
    """Convert positive weights to slot counts per period, with a minimum of one slot each."""
    rational_weights = [
        Fraction(weight).limit_denominator(10**9) or Fraction(weight)
        for weight in weights
    ]
    total, period = sum(rational_weights), 1
    for weight in rational_weights:
        period = lcm(period, (weight / total).denominator)
        if period > resolution:
            period = resolution
            break
    quotas = [max(1, round(weight / total * period)) for weight in rational_weights]
    common_divisor = gcd(*quotas)
    return [quota // common_divisor for quota in quotas]


def build_pfair_schedule(quotas: Sequence[int]) -> list[list[int]]:
    """Return each lane's slots in one period, scheduled earliest deadline first. Ties go to the lowest lane index."""
    period = sum(quotas)
    slots_by_lane = [[] for _ in quotas]
    releases = defaultdict(list, {0: list(range(len(quotas)))})
    ready_queue = []
    for slot in range(period):
        for lane in releases.pop(slot, ()):
            heapq.heappush(
                ready_queue,
                (-(-(len(slots_by_lane[lane]) + 1) * period // quotas[lane]), lane),
            )
        _, lane = heapq.heappop(ready_queue)
        slots_by_lane[lane].append(slot)
        releases[
            max(slot + 1, len(slots_by_lane[lane]) * period // quotas[lane])
        ].append(lane)
    return slots_by_lane


def _create_integer_df(
    spark: SparkSession, rows: Sequence[tuple], *columns: str
) -> DataFrame:
    return spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
    )


def _build_weight_table(spark: SparkSession, weights: SourceWeights) -> DataFrame:
    if isinstance(weights, Mapping):
        columns = {
            "source": pa.array(list(weights), pa.string()),
            "weight": np.fromiter(weights.values(), float),
        }
        weights = spark.createDataFrame(pa.table(columns))
    keyed_df = weights.selectExpr(_SOURCE_NAME_EXPR, "CAST(weight AS double) AS weight")
    return keyed_df.groupBy("name").agg(F.max("weight").alias("weight"))


def _assign_lanes(sources_df: DataFrame, resolution: int) -> DataFrame:
    """Assign a ``lane`` and an index within it (``seat``) to each source with a positive ``weight`` and ``size``.

    Lanes are spaced linearly in steps of ``1 / resolution``, or logarithmically in steps of 1% where that is finer.
    This gives at most ``sqrt(2 * resolution)`` linear lanes, and 230 logarithmic lanes per order of magnitude.
    """
    min_weight, max_weight, total_weight = sources_df.selectExpr(
        "min(weight)", "max(weight)", "sum(if(size > 0, weight, 0))"
    ).first()
    if (min_weight or 0) < 0 or not isfinite(max_weight or 0):
        raise ValueError("weights must be finite and not negative")
    # Round the total because the last digits of a floating-point sum depend on summation order.
    scaled_weight = col("weight") / float(f"{total_weight or 1:.9g}") * resolution
    lane = F.round(
        when(scaled_weight >= 100, scaled_weight).otherwise(
            100 + 100 * log(greatest(scaled_weight / 100, lit(1e-300)))
        )
    )
    sliced_df = _assign_random_slices(
        sources_df.filter("weight > 0 AND size > 0").withColumn(
            "lane", lane.cast("long")
        ),
        "name",
        0,
    )
    ranked_df = _rank_within_groups(
        sliced_df,
        _compute_slice_offsets(sliced_df, "lane").drop("size"),
        "lane",
        "name",
    )
    return ranked_df.selectExpr("name", "size", "weight", "lane", "rank AS seat")


def _assign_random_slices(df: DataFrame, id_col: str, seed: int) -> DataFrame:
    """Add a pseudo-random sort key (``luck``) and its range bucket (``slice``) to each row."""
    hashed_df = df.withColumn("luck", hash_fraction(id_col, lit(seed)))
    return hashed_df.withColumn(
        "slice",
        floor(
            col("luck")
            * _SLICES_PER_TASK
            * get_shuffle_partition_count(df.sparkSession)
        ),
    )


def _compute_slice_offsets(sliced_df: DataFrame, group_col: str) -> DataFrame:
    """For each group and slice, return the row count of the preceding slices (``shift``) and the group's ``size``."""
    group_window = Window.partitionBy(group_col)
    offset = F.sum("count").over(group_window.orderBy("slice")) - col("count")
    counts_df = sliced_df.groupBy(group_col, "slice").count()
    return counts_df.select(
        group_col,
        "slice",
        offset.alias("shift"),
        F.sum("count").over(group_window).alias("size"),
    )


def _rank_within_groups(
    sliced_df: DataFrame, offsets_df: DataFrame, group_col: str, id_col: str
) -> DataFrame:
    """Add each row's ``rank`` in its group by random sort key. Ranking per slice spreads large groups across tasks."""
    slice_rank = row_number().over(
        Window.partitionBy(group_col, "slice").orderBy("luck", id_col)
    )
    return sliced_df.join(offsets_df, [group_col, "slice"]).withColumn(
        "rank", col("shift") + slice_rank - 1
    )


def _generate_draws(ranked_df: DataFrame, max_epochs: float) -> DataFrame:
    """Generate one row per ``draw`` from a source, cycling through its documents in rank order."""
    run_size_expr = f"size * {EPOCHS_PER_RUN}"
    runs_df = ranked_df.filter("rank < draws").withColumn(
        "opening", expr(f"explode(sequence(rank, draws - 1, {run_size_expr}))")
    )
    if max_epochs > EPOCHS_PER_RUN:
        runs_df = repartition_for_parallelism(runs_df, "name", "opening")
    return runs_df.withColumn(
        "draw",
        expr(
            f"explode(sequence(opening, least(opening + {run_size_expr}, draws) - 1, size))"
        ),
    )


def _assign_slots(
    draws_df: DataFrame, schedule_df: DataFrame, period: int, block_documents: int
) -> DataFrame:
    return (
        draws_df.withColumn("block", expr(f"draw DIV {block_documents}"))
        .withColumn("turn", expr("block * seats + seat"))
        .join(schedule_df, "lane")
        .withColumn(
            "slot",
            expr(f"turn DIV quota * {period} + offsets[CAST(turn % quota AS int)]"),
        )
        .selectExpr(
            "row.*",
            f"slot * {block_documents} + draw % {block_documents} AS position",
            "slot",
            "block",
            f"block * seats * {period} DIV quota AS release",
            f"((block + 1) * seats * {period} + quota - 1) DIV quota AS deadline",
            f"quota / (seats * {period}) AS weight",
            "draw DIV size AS epoch",
        )
    )
