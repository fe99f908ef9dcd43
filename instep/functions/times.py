"""Time arithmetic that does not depend on the session's time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

from instep.functions.columns import column

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def moment(value: datetime) -> Column:
    """Convert a wall-clock datetime to a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value}'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the floor of ``seconds_between``. Negative values also round down."""
    return F.floor(seconds_between(start, end)).cast("long")


def month_of(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM."""
    return F.date_format(timestamp.cast("date"), "yyyy-MM")


def to_ordering_value(
    df: DataFrame, column_name: str, numeric_type: str = "bigint"
) -> Column:
    """Convert a column to an order-preserving number: epoch seconds for dates and timestamps, otherwise its value."""
    order_col = column(column_name)
    if isinstance(df.select(order_col).schema[0].dataType, TimestampNTZType | DateType):
        order_col = order_col.cast("timestamp_ntz") - moment(EPOCH)
    return order_col.cast(numeric_type)
