"""Classify premises as residential or non-residential from their meter reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, expr, nullifzero, when

from outfall.config import (
    DEFAULT_RULES,
    NON_RESIDENTIAL,
    RESIDENTIAL,
    WINTER_PERIODS,
    BillingRules,
)
from outfall.functions.statistics import log_use
from outfall.models.fitting import DEFAULT_PASSES, fit_probability, is_held_out
from outfall.operators.skew import aggregate_within_keys
from outfall.plans.billing.selection import join_accounts_to_premises
from outfall.sources.schemas import ACCOUNT
from outfall.sources.scratch import materialize
from outfall.sources.tables import Source, Tables

_SUMMER_PERIODS = (6, 7, 8, 9)
_SKETCH_ACCURACY = 200

_FEATURES = {
    "level": "level",
    "level_squared": "level * level",
    "summer_rise": "summer_rise",
    "summer_swing": "abs(summer_rise)",
    "summer_rise_capped": "least(abs(summer_rise), 0.5)",
    "level_by_rise": "level * summer_rise",
    "variation": "variation",
    "zero_share": "zero_share",
}


def unit_type_model(
    spark: SparkSession,
    source: Source,
    *,
    max_passes: int = DEFAULT_PASSES,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the probability that each metered account is non-residential, using only its meter reads.

    Features describe usage level and seasonality; labels come from the categories that map to a unit type.
    Every fifth lot is held out of training for evaluation.
    """
    tables = Tables(spark, source, rules)
    accounts = join_accounts_to_premises(tables).select(
        *ACCOUNT, "unit_type", is_held_out("lot_no").alias("held_out")
    )
    features_df = materialize(
        accounts.join(_build_usage_features(tables["meter_reads"]), ACCOUNT)
    )
    fallback_score = 1 / (1 + exp(4 - col("level")))
    label = col("unit_type") == NON_RESIDENTIAL
    score = fit_probability(
        features_df.filter("NOT held_out"), _FEATURES, label, fallback_score, max_passes
    )
    return features_df.select(*accounts.columns, score.alias("score")).withColumn(
        "predicted_type",
        when(col("score") >= 0.5, NON_RESIDENTIAL).otherwise(RESIDENTIAL),
    )


def _build_usage_features(reads: DataFrame) -> DataFrame:
    """Build account features from medians and quartiles, which are robust to meter rollover in any unit of measure."""

    def median_expr(periods: tuple[int, ...]) -> str:
        return f"percentile_approx(use, 0.5, {_SKETCH_ACCURACY}) FILTER (WHERE reading_period IN {periods})"

    def aggregate_usage(usage_df: DataFrame) -> DataFrame:
        return usage_df.groupBy(*ACCOUNT).agg(
            expr(
                f"percentile_approx(use, array(0.25, 0.5, 0.75), {_SKETCH_ACCURACY}) AS quartiles"
            ),
            expr(
                f"coalesce({median_expr(_SUMMER_PERIODS)} - {median_expr(WINTER_PERIODS)}, 0) AS summer_rise"
            ),
            expr("1 - count(use) / count(*) AS zero_share"),
        )

    usage = nullifzero(log_use("consumption")).cast("float").alias("use")
    usage_df = reads.dropna(subset=[*ACCOUNT, "consumption"]).select(
        *ACCOUNT, "reading_period", usage
    )
    return (
        aggregate_within_keys(usage_df, ACCOUNT, aggregate_usage)
        .selectExpr(
            "*",
            "coalesce(quartiles[1], 0) AS level",
            "coalesce(quartiles[2] - quartiles[0], 0) AS variation",
        )
        .selectExpr(
            *ACCOUNT, *(f"{feature} AS {name}" for name, feature in _FEATURES.items())
        )
    )
