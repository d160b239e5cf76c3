"""Date and timestamp helpers. The ledger stores UTC as TIMESTAMP_NTZ, regardless of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def epoch_micros(timestamp: str) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {timestamp})")


def is_effective_on(as_of_date: date) -> Column:
    """Check whether a date is in a row's effective range. Bounds are inclusive, and null means unbounded."""
    date_literal = f"DATE '{as_of_date.isoformat()}'"
    return expr(
        f"(effective_from_date IS NULL OR effective_from_date <= {date_literal})"
        f" AND (effective_to_date IS NULL OR effective_to_date >= {date_literal})"
    )
