"""Row markers of change batches and operation codes of change logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name of the marker column a change batch carries as its last column.
MARKER = "__rowMarker__"

# Row marker values: 0 insert, 1 update, 2 delete, 4 upsert (3 is undefined).
INSERT = 0
UPDATE = 1
DELETE = 2
UPSERT = 4
VALID_MARKERS = (INSERT, UPDATE, DELETE, UPSERT)
WRITE_MARKERS = (INSERT, UPDATE, UPSERT)

# Operation codes of a change-log row: 1 delete, 2 insert, 3 row image before
# an update, 4 row image after an update.
OP_DELETE = 1
OP_INSERT = 2
OP_UPDATE_BEFORE = 3
OP_UPDATE = 4
CHANGE_OPS = (OP_DELETE, OP_INSERT, OP_UPDATE)


def marker_or_insert(col: str | Column) -> Column:
    """A missing marker (NULL, or no marker column at all) means insert."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(INSERT)).cast("int")


def is_valid_marker(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(*VALID_MARKERS)


def op_name(col: str | Column) -> Column:
    """Decode a change-log operation code to its name."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c == OP_DELETE, "delete")
        .when(c == OP_INSERT, "insert")
        .when(c == OP_UPDATE_BEFORE, "update_before")
        .when(c == OP_UPDATE, "update")
    )


def marker_of_op(col: str | Column) -> Column:
    """Row marker for a change-log operation: insert 0, update 1, delete 2."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c == OP_INSERT, F.lit(INSERT))
        .when(c == OP_UPDATE, F.lit(UPDATE))
        .when(c == OP_DELETE, F.lit(DELETE))
        .cast("int")
    )
