"""Column expressions for amounts, dates and counts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tendertrace.model import MONEY_TYPE, Amount

TOTAL_TYPE = "decimal(28,2)"


def null_to_zero(amount: str) -> Column:
    """Replace a null amount with 0."""
    return F.expr(f"coalesce({amount}, CAST(0 AS {MONEY_TYPE}))")


def total(amount: str) -> Column:
    """Aggregate amounts into an exact decimal sum, or 0 if there are no non-null values."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS {TOTAL_TYPE})")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.expr(
        f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"
    )


def is_under_threshold(threshold: Amount) -> Column:
    """Whether a contract could have avoided a tender. One of unknown value could.

    Written as a disjunction, which Parquet scans can evaluate, unlike a coalesce.
    """
    value = F.col("total_value")
    return value.isNull() | (value < threshold)


def is_just_under_threshold(threshold: Amount) -> Column:
    """Check whether a contract's value is below the threshold by at most 10%."""
    value = F.col("total_value")
    return (value >= threshold * Decimal("0.9")) & (value < threshold)


def is_just_over_threshold(threshold: Amount) -> Column:
    """Whether a contract's value lies at the threshold or less than a tenth above it."""
    value = F.col("total_value")
    return (value >= threshold) & (value < threshold * Decimal("1.1"))


def strict_date(text: str) -> Column:
    """Parse a valid date in exactly yyyy-MM-dd format, returning null for anything else."""
    date_str = F.col(text).cast("string")
    return F.when(
        date_str.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        date_str.try_cast("date"),
    )


def count_unordered_pairs(count: str) -> Column:
    """Return the number of unordered pairs among ``count`` items."""
    return F.expr(f"{count} * ({count} - 1) DIV 2")
