"""Single-table extracts that filter rows by one billing rule or format their fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, get, split, substring_index, trim, when

from outfall.config import DEFAULT_RULES, DEFAULT_RUN_DATE, BillingRules, parse_run_date
from outfall.functions.keys import CUSTOMER_WIDTH, SEQUENCE_WIDTH, account_id
from outfall.functions.periods import in_year, typed_date
from outfall.functions.rules import (
    is_active,
    is_irrigation,
    is_open,
    is_sewer_code,
    is_water_code,
)
from outfall.functions.text import contains_any, zero_pad
from outfall.operators.latest import latest_per_key
from outfall.plans.billing.selection import premises
from outfall.sources.schemas import ACCOUNT, READ_COLUMNS
from outfall.sources.tables import Source, read_table


def active_accounts(
    spark: SparkSession, source: Source, *, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the account master rows with an active status."""
    return read_table(spark, source, "accounts").filter(is_active(rules=rules))


def padded_account_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account row's zero-padded customer and sequence numbers, showing which is too wide for an ID."""
    return read_table(spark, source, "accounts").select(
        *ACCOUNT,
        zero_pad("cust_no", CUSTOMER_WIDTH).alias("printed_customer"),
        zero_pad("cust_sequence", SEQUENCE_WIDTH).alias("printed_sequence"),
    )


def account_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the formatted ID of each distinct account."""
    return (
        read_table(spark, source, "accounts")
        .select(*ACCOUNT)
        .distinct()
        .withColumn("account_id", account_id())
    )


def sewer_rates(
    spark: SparkSession, source: Source, *, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return all sewer rate rows, whether open or ended."""
    return read_table(spark, source, "service_rates").filter(is_sewer_code(rules=rules))


def rates_without_end(spark: SparkSession, source: Source) -> DataFrame:
    """Return the open rate rows."""
    return read_table(spark, source, "service_rates").filter(is_open())


def rate_service_kinds(
    spark: SparkSession, source: Source, *, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Classify each rate row as a billing run would: ENDED, SEWER, WATER or OTHER."""
    is_sewer = is_sewer_code(rules=rules)
    is_water = is_water_code(rules=rules)
    service_kind = (
        when(~is_open(), "ENDED").when(is_sewer, "SEWER").when(is_water, "WATER")
    )
    return read_table(spark, source, "service_rates").withColumn(
        "service_kind", service_kind.otherwise("OTHER")
    )


def non_irrigation_lots(
    spark: SparkSession, source: Source, *, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return lots with a non-null, non-irrigation marker, whose consumption counts towards sewer bills."""
    return (
        read_table(spark, source, "lots")
        .filter(~is_irrigation(rules=rules))
        .select("lot_no", "misc_16")
    )


def family_lots(
    spark: SparkSession, source: Source, *, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return lots whose category contains a residential marker, even if another rule bills them as commercial."""
    lots = read_table(spark, source, "lots")
    return lots.filter(contains_any("misc_2", rules.residential_marks)).select(
        "lot_no", "misc_2"
    )


def lot_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lot's category and address, formatted as in the report."""
    return _read_premises(spark, source).select(
        "lot_no", "category", "service_address", "city", "state", "zip"
    )


def lot_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lot's service address and address join key."""
    return _read_premises(spark, source).select(
        "lot_no", "service_address", "address_key"
    )


def lot_places(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lot's trimmed city, state and ZIP code."""
    return _read_premises(spark, source).select("lot_no", "city", "state", "zip")


def lot_unit_types(
    spark: SparkSession, source: Source, *, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each lot's category and derived unit type, which indicates whether it is residential."""
    return premises(read_table(spark, source, "lots"), rules).select(
        "lot_no", "category", "unit_type"
    )


def mailing_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lot's full address on one line, or null if any component is null."""
    mailing_line_expr = (
        "concat(service_address, ', ', city, ', ', state, ' ', zip) AS mailing_line"
    )
    return _read_premises(spark, source).selectExpr("lot_no", mailing_line_expr)


def billing_year_averages(
    spark: SparkSession, source: Source, *, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the winter averages that take effect in the year of ``run_date``."""
    return read_table(spark, source, "winter_averages").filter(
        in_year("effective_date", parse_run_date(run_date).year)
    )


def distinct_reads(spark: SparkSession, source: Source) -> DataFrame:
    """Return the meter history with exact duplicates removed."""
    return read_table(spark, source, "meter_reads").distinct()


def latest_read_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return all meter reads at each account's latest read timestamp, including ties and duplicates."""
    return latest_per_key(
        read_table(spark, source, "meter_reads"), ACCOUNT, "read_dt"
    ).selectExpr(*READ_COLUMNS)


def reads_newest_first(spark: SparkSession, source: Source) -> DataFrame:
    """Return the meter history sorted by formatted account ID, then by read timestamp descending."""
    reads = (
        read_table(spark, source, "meter_reads")
        .select(account_id().alias("account_id"), "*")
        .drop(*ACCOUNT)
    )
    return reads.orderBy("account_id", desc("read_dt"), "ub_meter_con_id")


def upload_read_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the read date from each uploaded line, including rejected lines; invalid dates become null."""
    raw_read_dt = get(split("raw_line", ","), READ_COLUMNS.index("read_dt"))
    read_date = typed_date(substring_index(trim(raw_read_dt), " ", 1))
    return read_table(spark, source, "read_uploads").select(
        "line_id", "file_name", read_date.alias("read_day")
    )


def _read_premises(spark: SparkSession, source: Source) -> DataFrame:
    return premises(read_table(spark, source, "lots"))
