"""Change feed constants and row-level predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from instep.functions.columns import quote_identifier

CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"

# Required change feed metadata columns, in the order used to sort the changes for a key.
# The change type sorts lexicographically, so an insert follows a delete within the same commit.
FEED_COLUMNS = (COMMIT_TIMESTAMP, COMMIT_VERSION, CHANGE_TYPE)

INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"

COUNTED_TYPES = {"inserts": INSERT, "updates": POSTIMAGE, "deletes": DELETE}

# Default names of the two columns that an ingestion connector adds to every raw table.
DELETED_FLAG = "_deleted"
SYNCED_AT = "_synced"

OPERATION = "_operation"
SOURCE = "_source"


def is_type(*change_types: str) -> Column:
    """Check whether a row has one of the given change types."""
    return F.expr(f"{CHANGE_TYPE} IN ({', '.join(map(repr, change_types))})")


def is_change() -> Column:
    """Check whether a row is an insert, post-image or delete. Pre-images are excluded."""
    return is_type(INSERT, POSTIMAGE, DELETE)


def is_flagged(flag_column: str = DELETED_FLAG) -> Column:
    """Check whether a boolean or numeric soft-delete flag is set. Returns false for a null flag."""
    return F.expr(f"int({quote_identifier(flag_column)}) <=> 1")


def is_clear(flag_column: str = DELETED_FLAG) -> Column:
    """Check whether a soft-delete flag is false or 0. A null flag is neither set nor clear."""
    return F.expr(f"int({quote_identifier(flag_column)}) <=> 0")


def is_hard_or_soft_delete(flag_column: str | None = DELETED_FLAG) -> Column:
    """Check whether a change is a hard or soft delete. Only hard deletes match if ``flag_column`` is None."""
    return is_type(DELETE) | is_flagged(flag_column) if flag_column else is_type(DELETE)


def operation_code(flag_column: str = DELETED_FLAG) -> Column:
    """Return the bronze operation code: D, U, I, or the string NULL for an update with an unknown soft-delete flag."""
    return (
        F.when(is_hard_or_soft_delete(flag_column), "D")
        .when(is_type(INSERT), "I")
        .when(is_type(POSTIMAGE) & is_clear(flag_column), "U")
        .otherwise("NULL")
    )


def change_type_counts() -> list[Column]:
    """Return aggregates that count rows by change type, aliased to the keys of ``COUNTED_TYPES``."""
    return [
        F.count_if(is_type(change_type)).alias(name)
        for name, change_type in COUNTED_TYPES.items()
    ]


def commit_day() -> Column:
    """Return the commit date of a change feed row."""
    return F.col(COMMIT_TIMESTAMP).cast("date")
