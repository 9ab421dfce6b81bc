"""Approximate aggregates over the full meter read history, using fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from outfall.config import DEFAULT_RULES, UNKNOWN, BillingRules
from outfall.operators.joins import salted_join
from outfall.plans.billing.selection import get_account_unit_types
from outfall.plans.usage.monthly import MONTH_KEY
from outfall.sources.schemas import ACCOUNT
from outfall.sources.tables import Source, Tables, read_table

# 2^14 HyperLogLog buckets: a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# KLL size parameter: a rank error of about 0.05%.
_KLL_K = 8192
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Consumption has four decimal places, so scaling it to an integer for the sketch loses no precision.
_FIXED_POINT_SCALE = 10_000


def approx_read_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct accounts and meters read per billing month and per year (reported as period 0).

    Raw reads are scanned once and never shuffled: yearly estimates merge the monthly sketches.
    """
    account_hash = expr(
        "if(cust_no IS NULL OR cust_sequence IS NULL, NULL, xxhash64(cust_no, cust_sequence))"
    )
    monthly_sketches = (
        read_table(spark, source, "meter_reads")
        .filter("reading_year IS NOT NULL AND reading_period BETWEEN 1 AND 12")
        .groupBy(*MONTH_KEY)
        .agg(
            count("*").alias("read_rows"),
            hll_sketch_agg(account_hash, _HLL_LG_CONFIG_K).alias("accounts"),
            hll_sketch_agg("ub_meter_con_id", _HLL_LG_CONFIG_K).alias("meters"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "reading_period", expr("explode(array(reading_period, 0))")
        )
        .groupBy(*MONTH_KEY)
        .agg(
            F.sum("read_rows").alias("read_rows"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("accounts_read"),
            hll_sketch_estimate(hll_union_agg("meters")).alias("meters_read"),
        )
    )


def approx_consumption_quantiles(
    spark: SparkSession, source: Source, *, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate per-read consumption quantiles by unit type and month of year, for use as validation thresholds.

    Each quantile is an observed value from its group.
    """
    tables = Tables(spark, source, rules)
    reads = (
        tables["meter_reads"]
        .filter("consumption IS NOT NULL AND reading_period BETWEEN 1 AND 12")
        .select(*ACCOUNT, "reading_period", "consumption")
    )
    scaled_consumption = (col("consumption") * _FIXED_POINT_SCALE).cast("bigint")
    quantiles = {
        name: (
            kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(18,0)")
            / _FIXED_POINT_SCALE
        )
        for name, rank in _QUANTILES.items()
    }
    return (
        salted_join(reads, get_account_unit_types(tables), ACCOUNT, "left")
        .fillna({"unit_type": UNKNOWN})
        .groupBy("unit_type", "reading_period")
        .agg(
            count("*").alias("read_rows"),
            kll_sketch_agg_bigint(scaled_consumption, _KLL_K).alias("sketch"),
        )
        .withColumns(
            {name: value.cast("decimal(18,4)") for name, value in quantiles.items()}
        )
        .drop("sketch")
    )
