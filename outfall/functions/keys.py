"""Formatted account ids and the address join keys used to link accounts."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, trim, upper

from outfall.functions.columns import ColumnOrName
from outfall.functions.text import null_if_empty, zero_pad

# Width in characters of each part of a formatted account id.
CUSTOMER_WIDTH = 6
SEQUENCE_WIDTH = 3


def account_id(
    cust_no: ColumnOrName = "cust_no", cust_sequence: ColumnOrName = "cust_sequence"
) -> Column:
    """Format an account id as ``000123-004``; null if either number is null or exceeds its width."""
    return concat(
        zero_pad(cust_no, CUSTOMER_WIDTH),
        lit("-"),
        zero_pad(cust_sequence, SEQUENCE_WIDTH),
    )


def service_address(
    number: ColumnOrName = "street_number",
    directional: ColumnOrName = "street_directional",
    name: ColumnOrName = "street_name",
) -> Column:
    """Concatenate the trimmed street fields with spaces; null if any field is null.

    An empty directional leaves two inner spaces, as on the printed report.
    """
    space = lit(" ")
    return trim(concat(trim(number), space, trim(directional), space, trim(name)))


def address_key(address: ColumnOrName) -> Column:
    """Upper-case a service address to form the join key for linking accounts."""
    return upper(address)


def zip5(zip_code: ColumnOrName = "zip") -> Column:
    """Extract the first five digits of a zip code; null if it does not start with five digits."""
    return null_if_empty(regexp_extract(zip_code, "^ *([0-9]{5})", 1))
