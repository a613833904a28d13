"""Rows that a client program holds in memory, on their way into a typed table.

Literal rows, pandas frames and Arrow tables all become one Arrow table with
exactly the types of the target, and only then a DataFrame. So the same value
arrives the same way, whatever form it came in, and a value that doesn't fit
fails before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import types as T

from tidemark.versioned import VersionedTable, WriteRejectedError

_KINDS = {
    "integer": pa.types.is_integer, "floating": pa.types.is_floating, "decimal": pa.types.is_decimal,
    "text": lambda t: pa.types.is_string(t) or pa.types.is_large_string(t) or pa.types.is_string_view(t),
    "binary": lambda t: pa.types.is_binary(t) or pa.types.is_large_binary(t),
    "boolean": pa.types.is_boolean, "timestamp": pa.types.is_timestamp, "date": pa.types.is_date,
}
_TARGETS = {
    T.LongType(): pa.int64(), T.IntegerType(): pa.int32(), T.ShortType(): pa.int16(), T.DoubleType(): pa.float64(),
    T.FloatType(): pa.float32(), T.StringType(): pa.string(), T.BooleanType(): pa.bool_(), T.BinaryType(): pa.binary(),
    T.DateType(): pa.date32(), T.TimestampType(): pa.timestamp("us", "UTC"),
}
#: Kinds whose values may become another kind, if none of them changes.
_CONVERTIBLE = {("integer", "floating"), ("floating", "integer"), ("timestamp", "date")}


def _kind(of: pa.DataType) -> str:
    return next((name for name, test in _KINDS.items() if test(of)), str(of))


def _fitted(name: str, values: pa.Array | pa.ChunkedArray, target: pa.DataType) -> pa.Array | pa.ChunkedArray:
    own, wanted = _kind(values.type), _kind(target)
    if not pa.types.is_null(values.type) and own != wanted and (own, wanted) not in _CONVERTIBLE:
        raise WriteRejectedError(f"column {name} is {wanted}, got {own}")
    try:
        if pa.types.is_timestamp(values.type) and values.type.tz is None:
            values = values.cast(pa.timestamp(values.type.unit, "UTC"))
        fitted = values.cast(target)
    except pa.ArrowInvalid as e:
        raise WriteRejectedError(f"column {name}: {e}") from e
    if (own, wanted) == ("timestamp", "date") and pc.any(pc.not_equal(fitted.cast(values.type), values)).as_py():
        raise WriteRejectedError(f"column {name} is a date, got times of day")
    return fitted


def append_columns(table: VersionedTable, columns: pa.Table) -> None:
    """Append an Arrow table, matched by name in any order; columns it lacks are null."""
    schema = table.spec().schema
    unknown = set(columns.column_names) - set(schema.names)
    if unknown or len(set(columns.column_names)) < columns.num_columns:
        raise WriteRejectedError(f"unknown or repeated columns: {sorted(unknown) or columns.column_names}")
    fitted = {}
    for f in schema.fields:
        held = columns[f.name] if f.name in columns.column_names else pa.nulls(columns.num_rows)
        fitted[f.name] = _fitted(f.name, held, _TARGETS[f.dataType])
    table.append(table.spark.createDataFrame(pa.table(fitted), schema))


def append_frame(table: VersionedTable, frame: pd.DataFrame) -> None:
    """Append a pandas frame, matched by name; NaN, NaT and None are null, times without a zone are UTC."""
    try:
        columns = {str(c): pa.Array.from_pandas(frame[c]) for c in frame.columns}
    except (pa.ArrowInvalid, pa.ArrowTypeError) as e:
        raise WriteRejectedError(str(e)) from e
    append_columns(table, pa.table(columns))


def append_literals(table: VersionedTable, rows: Sequence[Sequence[object]]) -> None:
    """Append rows of Python values, matched to the table's columns by position."""
    names = table.spec().schema.names
    if any(len(r) != len(names) for r in rows):
        raise WriteRejectedError(f"every row must have {len(names)} values")
    try:
        columns = {c: pa.array([r[i] for r in rows]) for i, c in enumerate(names)}
    except (pa.ArrowInvalid, pa.ArrowTypeError) as e:
        raise WriteRejectedError(str(e)) from e
    append_columns(table, pa.table(columns))
