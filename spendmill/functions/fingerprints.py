"""Row hashes for comparing charges without shuffling all 49 columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmill.tables import REPORT_COLUMNS

# These bytes never occur in valid UTF-8, so they cannot collide with field values.
_FIELD_SEPARATOR = "CAST(X'FF' AS string)"
_NULL_SENTINEL = "CAST(X'FE' AS string)"


def charge_fingerprint() -> Column:
    """Hash all report columns with SHA-256, distinguishing nulls, empty strings and field boundaries."""
    values = ", ".join(
        f"coalesce(CAST({name} AS string), {_NULL_SENTINEL})" for name in REPORT_COLUMNS
    )
    return F.expr(f"unhex(sha2(concat_ws({_FIELD_SEPARATOR}, {values}), 256))")
