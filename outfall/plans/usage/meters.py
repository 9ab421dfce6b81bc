"""Track transfers of meter connections between accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from outfall.operators.ordering import KeyWindow, apply_window_plan
from outfall.sources.schemas import ACCOUNT, METER
from outfall.sources.scratch import materialize
from outfall.sources.tables import Source, read_table


def meter_handovers(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per meter transfer, sequencing each meter's accounts by their first read time.

    The previous account's final read remains its latest indefinitely, so the report keeps counting it
    while that account is active. ``overlapping`` flags transfers where the two accounts' read periods overlap.
    """
    read_periods = materialize(
        read_table(spark, source, "meter_reads")
        .selectExpr(METER, *ACCOUNT, "read_dt")
        .dropna()
        .groupBy(METER, *ACCOUNT)
        .agg(
            expr("min(read_dt) AS first_read_dt"), expr("max(read_dt) AS last_read_dt")
        )
        .withColumn("tenancy", struct(*ACCOUNT, "last_read_dt"))
    )

    def find_transfers(df: DataFrame, window: KeyWindow) -> DataFrame:
        return window.previous(df, "tenancy", "before").filter("before IS NOT NULL")

    return apply_window_plan(
        read_periods, [METER], ["first_read_dt", *ACCOUNT], find_transfers
    ).selectExpr(
        METER,
        *(f"before.{name} AS from_{name}" for name in ACCOUNT),
        *(f"{name} AS to_{name}" for name in ACCOUNT),
        "before.last_read_dt",
        "first_read_dt",
        "first_read_dt <= before.last_read_dt AS overlapping",
    )
