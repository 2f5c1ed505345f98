"""Column expressions for validating and normalizing payment IDs and codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_CATEGORY = "missing_value"

# The accepted point-of-sale entry mode codes.
ENTRY_MODES = ("0", "1", "2", "5", "7", "80", "81", "90", "91")

_VALID_ID_PATTERN = r"\A(?:[A-Za-z]++[0-9]|[0-9]++[A-Za-z])[A-Za-z0-9]*+\z"


def is_valid_id(column: str) -> Column:
    """Return whether the ID is ASCII alphanumeric with both letters and digits; never null."""
    return F.col(column).rlike(_VALID_ID_PATTERN).eqNullSafe(True)


def postcode_area(postcode: Column | str) -> Column:
    """Extract the area of an uppercase postcode: its first two characters with digits removed."""
    return F.translate(F.substring(postcode, 1, 2), "0123456789", "")


def fill_missing_category(column: str) -> Column:
    """Replace nulls in a string column with `MISSING_CATEGORY`, keeping the column name."""
    return F.coalesce(column, F.lit(MISSING_CATEGORY)).alias(column)
