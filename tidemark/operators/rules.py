"""Row rules: named checks, constraints that accept or reject whole batches,
generated columns, JSON line validation and empty-typed column resolution.

A rule fails only when it evaluates to false; a null result passes, as in SQL
CHECK constraints.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ConstraintViolation(ValueError):
    """A batch holds rows that fail a constraint; nothing was written."""


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Names of the rules a row fails, in the order given; empty when it passes all."""
    tags = [F.when(~F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules.items()]
    return F.filter(F.array(*tags), lambda x: x.isNotNull())


def split_valid(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Every row with ``failed_rules``; an empty list marks a valid row."""
    return df.withColumn("failed_rules", failed_rules(rules))


_REFUSED = "refused row: "


def guarded(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """``df``, made to fail while it is computed if a row doesn't pass all ``checks``.

    ``checks`` maps what is wrong to a condition that good rows fulfil; null
    passes. So rows are checked by the job that writes them, in one pass. Apply
    it last: Spark may compute the columns of a join for rows that it then drops.
    """
    first = df.columns[0]
    value = F.col(f"`{first}`")
    for wrong, condition in checks.items():
        value = F.when(~F.coalesce(condition, F.lit(True)), F.raise_error(F.lit(_REFUSED + wrong))).otherwise(value)
    return df.withColumn(first, value)


@contextmanager
def refusals() -> Iterator[None]:
    """Turn the failure of a job over ``guarded`` rows into a ConstraintViolation."""
    try:
        yield
    except PySparkException as e:
        found = re.search(f"{_REFUSED}([^\n]*)", str(e))
        if not found:
            raise
        raise ConstraintViolation(found[1].split(" SQLSTATE")[0]) from e


def apply_generated(df: DataFrame, generated: Mapping[str, str]) -> DataFrame:
    """Compute generated columns that are absent; check the ones supplied.

    A supplied value must equal the generated one, null-safe; otherwise the
    write is rejected.
    """
    for name, sql in generated.items():
        if name in df.columns:
            bad = df.where(~F.col(name).eqNullSafe(F.expr(sql))).limit(1).count()
            if bad:
                raise ConstraintViolation(f"supplied {name} differs from its rule {sql}")
        else:
            df = df.withColumn(name, F.expr(sql))
    return df


def resolve_void(df: DataFrame, types: Mapping[str, T.DataType | str]) -> DataFrame:
    """Give columns whose type is or contains void (all-null) the types given.

    Nested voids count (an array of arrays of void); columns without void stay
    as they are, and a void column with no type given is an error, because
    writing a void column would store a column nobody can read back typed.
    """
    out = []
    for f in df.schema.fields:
        if _has_void(f.dataType):
            if f.name not in types:
                raise TypeError(f"column {f.name} has no type ({f.dataType.simpleString()})")
            out.append(F.col(f.name).cast(types[f.name]).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def _has_void(t: T.DataType) -> bool:
    if isinstance(t, T.NullType):
        return True
    if isinstance(t, T.ArrayType):
        return _has_void(t.elementType)
    if isinstance(t, T.MapType):
        return _has_void(t.keyType) or _has_void(t.valueType)
    if isinstance(t, T.StructType):
        return any(_has_void(f.dataType) for f in t.fields)
    return False


def void_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if _has_void(f.dataType)]


_NUMERIC_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def parse_reading_lines(lines: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Validate and type JSON reading lines.

    Accepted: a JSON object whose exact-case key ``sensor`` is a string and
    ``obs_ts`` a timestamp text (no zone, read as UTC); ``value``, when present
    and not null, must be a number.  Other keys are ignored.  The result has
    ``sensor``, ``obs_ts``, ``value`` and ``reason`` (null for accepted lines).
    """
    # In an array, a line must be followed by its own hash and the end: it can't have text after its object.
    mark = F.md5("line")
    elements = F.try_parse_json(F.concat(F.lit("["), "line", F.lit(',"'), mark, F.lit('"]')))
    alone = (F.try_variant_get(elements, "$[1]", "string") == mark) & F.try_variant_get(elements, "$[2]", "variant").isNull()
    v = F.when(alone, F.try_variant_get(elements, "$[0]", "variant"))
    parsed = lines.select(*lines.columns, v.alias("_v"))

    def kind(path: str) -> Column:
        return F.expr(f"schema_of_variant(variant_get(_v, '$.{path}'))")

    text_ts = F.expr("try_cast(variant_get(_v, '$.obs_ts', 'string') AS timestamp_ntz)")
    micros = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', "
        "try_cast(variant_get(_v, '$.obs_ts', 'string') AS timestamp_ntz))"
    )
    value_kind = kind("value")
    value_ok = value_kind.isNull() | (value_kind == "VOID") | F.exists(
        F.array(*[F.lit(p) for p in _NUMERIC_PREFIXES]), lambda p: value_kind.startswith(p))
    reason = (
        F.when(F.col("_v").isNull(), F.lit("not JSON"))
        .when(~F.schema_of_variant("_v").startswith("OBJECT"), F.lit("not an object"))
        .when(F.coalesce(kind("sensor"), F.lit("")) != "STRING", F.lit("sensor missing or not text"))
        .when(F.coalesce(kind("obs_ts"), F.lit("")) != "STRING", F.lit("obs_ts missing or not text"))
        .when(text_ts.isNull(), F.lit("obs_ts not a timestamp"))
        .when(
            F.expr("variant_get(_v, '$.obs_ts', 'string')").rlike(r":.*[A-Za-z+-]"), F.lit("obs_ts has a time zone")
        )
        .when(~value_ok, F.lit("value not a number"))
    )
    return parsed.select(
        *lines.columns,
        F.expr("variant_get(_v, '$.sensor', 'string')").alias("sensor"),
        F.timestamp_micros(micros).alias("obs_ts"),
        F.expr("try_variant_get(_v, '$.value', 'double')").alias("value"),
        reason.alias("reason"),
    )
