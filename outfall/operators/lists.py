"""Delimited lists for printed reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_set,
    size,
    sort_array,
    substring,
    when,
)

SEPARATOR = ", "
_BUCKET_PREFIX_LENGTH = 3


def concat_distinct_sorted(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    summing: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key with its distinct non-null strings sorted and concatenated into ``output_col``.

    The list is null if the key has no non-null values. Columns in ``summing`` are also summed per key.

    Values are bucketed by prefix, then sorted and concatenated in parallel, so the final task for a key
    only merges partial lists. The result is still a single value: build it only for keys that
    need it in the report, and join it after the last shuffle.
    """
    sorted_values = sort_array(collect_set(value_col))
    concatenated = when(size(sorted_values) > 0, array_join(sorted_values, SEPARATOR))
    sums = [F.sum(column).alias(column) for column in summing]
    partial_lists_df = df.groupBy(
        *keys, substring(value_col, 1, _BUCKET_PREFIX_LENGTH)
    ).agg(concatenated.alias(value_col), *sums)
    return partial_lists_df.groupBy(*keys).agg(concatenated.alias(output_col), *sums)
