"""Test the billing report with catalog tables and views as its sources and target."""

import pytest

from outfall.config import BillingRules, InvalidParameter
from outfall.plans.billing.warehouse import CATALOG_NAMES, catalog_report
from outfall.sources.schemas import SchemaError
from outfall.sources.tables import read_table
from tests.support import to_multiset
from tests.test_report import REPORT, TABLES, bills


@pytest.fixture
def names(spark, make_folder):
    """Register the sources as temp views with reordered and extra columns, using a database table for lots."""
    data_dir = make_folder(**TABLES)
    for table in CATALOG_NAMES:
        source_df = read_table(spark, data_dir, table)
        source_df.selectExpr(
            "'x' AS remark", *reversed(source_df.columns)
        ).createOrReplaceTempView(f"own_{table}")
    spark.sql("CREATE DATABASE IF NOT EXISTS billing")
    spark.sql("DROP TABLE IF EXISTS billing.lots")
    spark.catalog.createTable("billing.lots", f"{data_dir}/lots.parquet")
    return {table: f"own_{table}" for table in CATALOG_NAMES} | {"lots": "billing.lots"}


def test_each_run_overwrites_target_table_or_view(spark, names):
    catalog_report(
        spark,
        names,
        result="billing.bills",
        as_view=True,
        rules=BillingRules(cycles=[6]),
    )
    assert spark.catalog.getTable("billing.bills").tableType == "VIEW"
    assert spark.table("billing.bills").count() == 2
    assert (
        catalog_report(
            spark, names, result="billing.bills", rules=BillingRules(cycles=[99])
        ).count()
        == 0
    )
    catalog_report(spark, names, result="billing.bills")
    assert bills(spark.newSession().sql("SELECT * FROM billing.bills")) == to_multiset(
        REPORT
    )


def test_invalid_source_or_target_fails_before_write(spark, names, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table or view nowhere"):
        catalog_report(spark, names | {"meter_reads": "nowhere"}, tmp_path)
    with pytest.raises(SchemaError, match="misc_16 is missing"):
        catalog_report(spark, names | {"lots": "own_accounts"}, tmp_path)
    with pytest.raises(InvalidParameter, match="one of the sources"):
        catalog_report(spark, names, tmp_path, result="BILLING.LOTS")
    assert not list(tmp_path.iterdir())
