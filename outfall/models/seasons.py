"""Cluster accounts by seasonal usage profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest, lit, transform

from outfall.concurrency import run_concurrently
from outfall.config import WINTER_PERIODS
from outfall.functions.columns import prevent_inlining
from outfall.functions.statistics import median_of_sorted
from outfall.models.fitting import warn_if_not_converged
from outfall.plans.usage.monthly import apply_to_monthly_use
from outfall.sources.schemas import ACCOUNT
from outfall.sources.scratch import materialize
from outfall.sources.tables import Source, read_table

# k-means|| initialisation tends to waste a cluster on a few outliers and random initialisation tends to miss
# small clusters, so try both and keep the model with the lowest training cost.
_KMEANS_INITS = (("random", 1), ("k-means||", 2), ("k-means||", 3))
_TOLERANCE = 2e-3


def seasonal_profile_clusters(
    spark: SparkSession, source: Source, *, clusters: int = 4, max_passes: int = 40
) -> DataFrame:
    """Cluster accounts by seasonal usage profile and return each account's cluster and winter share.

    A profile is the median usage in each of the twelve periods, normalised to sum to one. If the winter
    share is far from a third, the winter average is a poor proxy for the whole year. Accounts with a
    missing period or no usage are excluded.
    """
    profiles = materialize(
        apply_to_monthly_use(
            read_table(spark, source, "meter_reads"), _build_seasonal_profiles
        )
    )
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    if features_df.isEmpty():
        clustered = features_df.withColumn("cluster_no", lit(0))
    else:
        clustered = _fit_best_model(features_df, clusters, max_passes).transform(
            features_df
        )
    winter_share = " + ".join(f"profile[{period - 1}]" for period in WINTER_PERIODS)
    return clustered.selectExpr(
        *ACCOUNT, f"{winter_share} AS winter_share", "cluster_no"
    )


def _build_seasonal_profiles(months: DataFrame) -> DataFrame:
    usage_by_period = "transform(sequence(1, 12), p -> sort_array(filter(months, m -> m.reading_period = p).use))"
    medians = transform(
        expr(usage_by_period),
        lambda values: greatest(median_of_sorted(values), lit(0.0)),
    )
    return (
        months.groupBy(*ACCOUNT)
        .agg(
            expr(
                "collect_list(struct(reading_period, CAST(monthly_use AS double) AS use)) AS months"
            )
        )
        .filter("size(array_distinct(months.reading_period)) = 12")
        .withColumn("medians", medians)
        .withColumn(
            "total", prevent_inlining(expr("aggregate(medians, 0D, (a, b) -> a + b)"))
        )
        .filter("total > 0")
        .selectExpr(*ACCOUNT, "transform(medians, median -> median / total) AS profile")
    )


def _fit_best_model(
    features_df: DataFrame, clusters: int, max_passes: int
) -> KMeansModel:
    def fit(init_config: tuple[str, int]) -> KMeansModel:
        mode, seed = init_config
        # Unlike the block solver, the row solver handles fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=clusters,
            initMode=mode,
            seed=seed,
            maxIter=max_passes,
            tol=_TOLERANCE,
            solver="row",
        )
        return kmeans.setPredictionCol("cluster_no").fit(features_df)

    best_model = min(
        run_concurrently(features_df.sparkSession, fit, _KMEANS_INITS),
        key=lambda model: model.summary.trainingCost,
    )
    warn_if_not_converged(best_model.summary.numIter, max_passes)
    return best_model
