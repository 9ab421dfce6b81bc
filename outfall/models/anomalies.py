"""Anomaly scoring for meter reads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    percentile_approx,
    when,
)

from outfall.config import DEFAULT_RULES, UNKNOWN, BillingRules
from outfall.functions.statistics import log_use, use_from_log
from outfall.operators.joins import salted_join, sized_join, splittable_join
from outfall.operators.skew import aggregate_within_keys
from outfall.plans.billing.selection import get_account_unit_types
from outfall.sources.schemas import ACCOUNT, READ_COLUMNS
from outfall.sources.scratch import Scratch
from outfall.sources.tables import Source, Tables

# Meter history is per account, so it resets for a new tenant. An account's reads with no meter share one history.
_METER_KEYS = [*ACCOUNT, "meter"]
_PEER_GROUP_KEYS = ["unit_type", "season"]
_SKETCH_ACCURACY = 200
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MIN_SPREAD = 0.1


def read_anomaly_scores(
    spark: SparkSession,
    source: Source,
    *,
    limit: float = 4.0,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each read with its expected consumption and an anomaly ``score`` from 0 (expected) to 1 (impossible).

    Expected consumption is the meter's median plus the seasonal offset of its peer group (same unit type
    and period), shrunk towards the peer median for meters with few reads. ``deviation`` is the robust
    z-score of log usage, and the score reaches 0.5 when its magnitude equals ``limit``.
    ``finding`` is MISSING, NEGATIVE, TOO_HIGH, TOO_LOW or PLAUSIBLE.
    """
    tables = Tables(spark, source, rules)
    scratch = Scratch(spark)
    reads = tables["meter_reads"].withColumn(
        "meter", expr("coalesce(ub_meter_con_id, -1)")
    )
    valid_usage = (
        reads.filter("consumption >= 0")
        .select(*_METER_KEYS, log_use("consumption").alias("use"))
        .dropna()
    )
    meter_stats = aggregate_within_keys(valid_usage, _METER_KEYS, _compute_meter_stats)
    meters = scratch.save(
        splittable_join(meter_stats, get_account_unit_types(tables), ACCOUNT, "left")
    )
    # Add derived columns after the join to keep them out of the shuffle.
    enriched_reads = (
        salted_join(reads, meters, _METER_KEYS, "left", join=sized_join)
        .fillna({"unit_type": UNKNOWN})
        .withColumn(
            "season", expr("if(reading_period BETWEEN 1 AND 12, reading_period, 0)")
        )
        .withColumn("use", log_use("consumption"))
    )
    peer_stats = scratch.save(
        enriched_reads.filter("consumption >= 0")
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(
            *_median_and_spread(col("use"), "peer"),
            *_median_and_spread(expr("use - own_middle"), "shift"),
        )
    )
    return _score_reads(
        splittable_join(enriched_reads, peer_stats, _PEER_GROUP_KEYS, "left"), limit
    )


def _compute_meter_stats(reads: DataFrame) -> DataFrame:
    return reads.groupBy(*_METER_KEYS).agg(
        count("*").alias("own_reads"), *_median_and_spread(col("use"), "own")
    )


def _median_and_spread(value: Column, prefix: str) -> list[Column]:
    quartiles = percentile_approx(value, [0.25, 0.5, 0.75], _SKETCH_ACCURACY)
    spread = (quartiles[2] - quartiles[0]) / _NORMAL_IQR
    return [quartiles[1].alias(f"{prefix}_middle"), spread.alias(f"{prefix}_spread")]


def _score_reads(reads: DataFrame, limit: float) -> DataFrame:
    def apply_shrinkage(meter_expr: str, peer_expr: str) -> Column:
        return expr(
            f"coalesce(trust * ({meter_expr}) + (1 - trust) * {peer_expr}, {peer_expr})"
        )

    expected = apply_shrinkage("own_middle + shift_middle", "peer_middle")
    spread = greatest(
        apply_shrinkage("(own_spread + shift_spread) / 2", "peer_spread"),
        lit(_MIN_SPREAD),
    )
    deviation = col("deviation")
    is_non_negative = col("consumption") >= 0
    finding = (
        when(isnull("consumption"), "MISSING")
        .when(~is_non_negative, "NEGATIVE")
        .when(deviation >= limit, "TOO_HIGH")
        .when(deviation <= -limit, "TOO_LOW")
        .otherwise("PLAUSIBLE")
    )
    score = when(
        is_non_negative, deviation**2 / (deviation**2 + limit**2)
    ).otherwise(1.0)
    return (
        reads.withColumn("trust", expr("1 - pow(own_reads, -1.5)"))
        .select(
            *READ_COLUMNS,
            use_from_log(expected).alias("expected_consumption"),
            ((col("use") - expected) / spread).alias("deviation"),
        )
        .withColumns({"score": score, "finding": finding})
    )
