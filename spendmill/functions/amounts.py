"""Monetary arithmetic. Sums use decimals, so results do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmill.tables import AMOUNT, TOTAL

# A plain cast would also accept padded text and non-ASCII digits, and would hang on a very
# long exponent. Such a number either overflows or rounds to 0.
_DIGITS = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_NUMBER_PATTERN = rf"^[+-]?{_DIGITS}(?:[eE][+-]?0*[0-9]{{1,4}})?\z"
_ZERO_PATTERN = (
    rf"^[+-]?(?:{_DIGITS}[eE]-0*+[0-9]{{5,}}|(?:0++\.?0*+|\.0++)[eE][+-]?[0-9]++)\z"
)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def parse_amount(text: Column) -> Column:
    """Parse a number of magnitude below 1e16, rounded half up to 12 places; otherwise null."""
    return F.coalesce(
        F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(AMOUNT)),
        F.when(text.rlike(_ZERO_PATTERN), F.lit(0).cast(AMOUNT)),
    )


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with a zero of type `TOTAL`."""
    return F.coalesce(amount, F.lit(0).cast(TOTAL))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum over rows matching `where`, or 0 if there are no non-null values."""
    return zero_if_null(
        F.sum(amount if where is None else F.when(where, _to_column(amount)))
    )


def sum_counts_if(count: Column | str, where: Column | None = None) -> Column:
    """Return the sum of partial counts over rows matching `where`, or 0 if there are none."""
    return F.coalesce(
        F.sum(count if where is None else F.when(where, _to_column(count))), F.lit(0)
    )


def reduce_precision(amount: Column | str) -> Column:
    """Cast a total to precision 36. At precision 38, Spark arithmetic would reduce the scale."""
    return _to_column(amount).cast("decimal(36,12)")


def difference(left: Column | str, right: Column | str) -> Column:
    """Subtract `right` from `left`, preserving all 12 decimal places."""
    return (reduce_precision(left) - reduce_precision(right)).cast(TOTAL)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if `denominator` is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )
