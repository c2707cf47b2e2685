"""Union change batches whose columns drift from batch to batch."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.markers import MARKER

# Lossless widenings a later batch may apply to a column's type (Spark type names).
_WIDENING = {
    ("tinyint", "smallint"), ("tinyint", "int"), ("tinyint", "bigint"), ("smallint", "int"),
    ("smallint", "bigint"), ("int", "bigint"), ("float", "double"), ("int", "double"),
    ("smallint", "double"), ("tinyint", "double"), ("date", "timestamp_ntz"),
}


class SchemaDriftError(ValueError):
    """A column changed type other than by lossless widening."""


def _name(t: T.DataType) -> str:
    return t.simpleString()


def _unify(a: T.DataType, b: T.DataType, column: str) -> T.DataType:
    if a == b:
        return a
    if (_name(a), _name(b)) in _WIDENING:
        return b
    if (_name(b), _name(a)) in _WIDENING:
        return a
    if isinstance(a, T.DecimalType) and isinstance(b, T.DecimalType):
        scale = max(a.scale, b.scale)
        whole = max(a.precision - a.scale, b.precision - b.scale)
        if whole + scale <= 38:
            return T.DecimalType(whole + scale, scale)
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    raise SchemaDriftError(f"column {column!r} changes type from {_name(a)} to {_name(b)}")


def exactly(column: str, found: T.DataType, declared: T.DataType) -> Column:
    """A column in its declared type; a value that the type cannot hold exactly fails the job.

    Numbers may change to other kinds of numbers. A column of any other type that
    differs from the declared one may hold NULLs only, as where a tool had no value to
    infer a type from.
    """
    value = F.col(column)
    if found == declared:
        return value
    message = F.concat(F.lit(f"column {column} is {_name(declared)}, which cannot hold "), value.cast("string"))
    refused = F.raise_error(message).cast(declared)
    if isinstance(found, T.NumericType) and isinstance(declared, T.NumericType):
        cast = value.try_cast(declared)
        # Two numbers of different kinds may compare equal after rounding, so the way back is compared.
        same = cast.isNotNull() & cast.try_cast(found).eqNullSafe(value)
        return F.when(value.isNull() | same, cast).otherwise(refused)
    return F.when(value.isNull(), F.lit(None).cast(declared)).otherwise(refused)


def align_to(frames: Sequence[DataFrame], schema: T.StructType) -> DataFrame:
    """Union batches whose types were each inferred from the batch's own values, in the table's declared types.

    Columns match by name. One that a batch lacks is NULL there, one that is not declared is left out,
    and a missing marker means insert.
    """
    fields = [f for f in schema.fields if f.name != MARKER]
    aligned = []
    for df in frames:
        found = {f.name: f.dataType for f in df.schema.fields}
        columns = [
            (exactly(f.name, found[f.name], f.dataType) if f.name in found else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in fields
        ]
        marker = F.coalesce(F.col(MARKER).cast("int"), F.lit(0)) if MARKER in found else F.lit(0)
        aligned.append(df.select(*columns, marker.alias(MARKER)))
    return reduce(DataFrame.unionByName, aligned)


def align_batches(
    frames: Sequence[DataFrame],
    schema: T.StructType | None = None,
    on_new_column: str = "add",
) -> DataFrame:
    """Union batches by column name into one schema.

    A batch without a marker column is all inserts. A column missing from a
    batch is NULL there. A column first seen in a later batch is added as
    nullable (``on_new_column="add"``), dropped (``"ignore"``) or rejected
    (``"fail"``). Types may widen losslessly; any other change raises.
    """
    if not frames:
        raise ValueError("no batches to align")
    fields: dict[str, T.DataType] = {}
    order: list[str] = []
    if schema is not None:
        for f in schema.fields:
            fields[f.name] = f.dataType
            order.append(f.name)
    for i, df in enumerate(frames):
        for f in df.schema.fields:
            if f.name in fields:
                fields[f.name] = _unify(fields[f.name], f.dataType, f.name)
            elif schema is not None or i > 0:
                if on_new_column == "fail":
                    raise SchemaDriftError(f"undeclared column {f.name!r}")
                if on_new_column == "ignore":
                    continue
                fields[f.name] = f.dataType
                order.append(f.name)
            else:
                fields[f.name] = f.dataType
                order.append(f.name)
    if MARKER not in fields:
        fields[MARKER] = T.IntegerType()
        order.append(MARKER)
    out = None
    for df in frames:
        present = set(df.columns)
        cols = []
        for name in order:
            if name in present:
                cols.append(F.col(name).cast(fields[name]).alias(name))
            elif name == MARKER:
                cols.append(F.lit(0).cast("int").alias(name))
            else:
                cols.append(F.lit(None).cast(fields[name]).alias(name))
        aligned = df.select(*cols)
        out = aligned if out is None else out.unionByName(aligned)
    return out
