"""Validate and load raw lines from meter read files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, split, when

from outfall.functions.uploads import first_format_error, parse_fields
from outfall.operators.joins import with_match_flag
from outfall.sources.schemas import ACCOUNT, READ_COLUMNS
from outfall.sources.stored import AppendOnlyTable, Output, resolve_output_dir
from outfall.sources.tables import Source, Tables

OK = "OK"


def validate_upload_lines(uploads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Assign each line a ``status``. Valid lines get seven typed columns; invalid lines keep their raw text."""
    parsed = (
        uploads.withColumn("fields", split("raw_line", ","))
        .withColumns(parse_fields("fields"))
        .withColumn("fault", first_format_error("raw_line", "fields", "read_dt"))
    )
    status = coalesce("fault", when(col("is_known"), OK).otherwise("UNKNOWN_ACCOUNT"))
    return (
        with_match_flag(parsed, accounts, ACCOUNT, "is_known")
        .withColumn("status", status)
        .selectExpr(
            "line_id",
            "file_name",
            "received_at",
            "status",
            f"if(status = '{OK}', NULL, raw_line) AS raw_line",
            *(f"if(status = '{OK}', {name}, NULL) AS {name}" for name in READ_COLUMNS),
        )
    )


def filter_valid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return validated_lines.filter(col("status") == OK)


def refused_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the columns needed to locate and fix them."""
    return validated_lines.filter(col("status") != OK).selectExpr(
        "line_id", "file_name", "received_at", "raw_line", "status"
    )


def read_upload_load(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load raw meter read files and return each line's status, with typed values for valid lines.

    Lines not yet in ``upload_lines`` are validated and appended to it. Valid reads are then written to
    ``uploaded_reads``, which has the meter history schema, and rejected lines to ``refused_lines``.
    The load is idempotent: a rerun adds no duplicates and completes any interrupted run.
    """
    tables = Tables(spark, source)
    output_dir = resolve_output_dir(spark, output)
    lines_table = AppendOnlyTable(spark, f"{output_dir}/upload_lines")
    reads_table = AppendOnlyTable(spark, f"{output_dir}/uploaded_reads")
    rejected_table = AppendOnlyTable(spark, f"{output_dir}/refused_lines")

    uploads = tables["read_uploads"]
    existing_lines = lines_table.read_if_any()
    new_lines = (
        uploads
        if existing_lines is None
        else uploads.join(existing_lines, "line_id", "left_anti")
    )
    lines_table.append(validate_upload_lines(new_lines, tables["accounts"]))
    for batch_number in range(
        rejected_table.last_number + 1, lines_table.last_number + 1
    ):
        validated_lines = lines_table.read(batch_number)
        reads_table.append(
            filter_valid_lines(validated_lines).selectExpr(*READ_COLUMNS), batch_number
        )
        rejected_table.append(refused_lines(validated_lines), batch_number)

    result = (
        lines_table.read()
        if existing_lines is None
        else lines_table.read().join(uploads, "line_id", "left_semi")
    )
    return result.selectExpr("line_id", "status", *READ_COLUMNS)
