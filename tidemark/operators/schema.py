"""Schema rules for writes: enforcement, evolution and column changes.

Incoming columns are matched to the table by name, without regard to case.
Unknown columns are refused unless evolution is on, in which case they are
appended to the schema in incoming order; a column whose type differs from
the table's is always refused.  Missing nullable columns read as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """Incoming rows do not fit the table schema."""


def align(table: T.StructType, incoming: DataFrame, evolve: bool = False) -> tuple[T.StructType, DataFrame]:
    """The (possibly widened) table schema and ``incoming`` laid out in it."""
    by_lower = {f.name.lower(): f for f in table.fields}
    new_fields = []
    renames = {}
    for f in incoming.schema.fields:
        target = by_lower.get(f.name.lower())
        if target is None:
            new_fields.append(f)
            continue
        if target.dataType != f.dataType and not isinstance(f.dataType, T.NullType):
            raise SchemaMismatch(
                f"column {f.name} is {f.dataType.simpleString()}, "
                f"the table has {target.dataType.simpleString()}"
            )
        renames[target.name] = f.name
    if new_fields and not evolve:
        raise SchemaMismatch(
            "unknown columns " + ", ".join(f.name for f in new_fields)
            + "; enable schema evolution to add them"
        )
    schema = T.StructType(list(table.fields) + [
        T.StructField(f.name, f.dataType, True) for f in new_fields
    ])
    new_names = {f.name for f in new_fields}
    cols = []
    for f in schema.fields:
        src = renames.get(f.name) or (f.name if f.name in new_names else None)
        if src is not None:
            cols.append(F.col(src).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return schema, incoming.select(*cols)


def add_column(schema: T.StructType, name: str, dtype: T.DataType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(name, dtype, True)])


def move_first(schema: T.StructType, name: str) -> T.StructType:
    first = [f for f in schema.fields if f.name == name]
    return T.StructType(first + [f for f in schema.fields if f.name != name])


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    return df.withColumnRenamed(old, new)
