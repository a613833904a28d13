"""Setting up versioned tables and changing what is declared about them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import schema as sch
from tidemark.versioned import Spec, VersionedTable

#: A table with this property set to ``true`` takes new columns from appended rows.
ACCEPT_NEW_COLUMNS = "accept_new_columns"


def _empty(table: VersionedTable, columns: str) -> tuple[DataFrame, dict[str, str]]:
    """No rows of the declared type, and a rule for each column declared NOT NULL."""
    schema = T.StructType.fromDDL(columns)
    rules = {f"{f.name}_not_null": f"`{f.name}` IS NOT NULL" for f in schema.fields if not f.nullable}
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])
    return table.spark.createDataFrame([], nullable), rules


def create(table: VersionedTable, columns: str, properties: Mapping[str, str] | None = None) -> None:
    """An empty table with columns as in ``id bigint NOT NULL, name string``; fails if it exists."""
    rows, rules = _empty(table, columns)
    table.create(rows, properties=properties, constraints=rules)


def create_if_absent(table: VersionedTable, columns: str, properties: Mapping[str, str] | None = None) -> bool:
    """Create the table unless there is one, whatever its columns; tells whether it was created."""
    if table.exists():
        return False
    create(table, columns, properties)
    return True


def create_or_replace(table: VersionedTable, columns: str, properties: Mapping[str, str] | None = None) -> None:
    """An empty table with these columns and properties only; earlier versions stay readable."""
    if not create_if_absent(table, columns, properties):
        rows, rules = _empty(table, columns)
        table.overwrite(rows, operation="REPLACE", spec=Spec(rows.schema, [], dict(properties or {}), rules))


def set_properties(table: VersionedTable, properties: Mapping[str, str]) -> None:
    """Set these properties and keep the others, as a new version without new rows."""
    spec = table.spec()
    spec.properties = {**spec.properties, **properties}
    table.commit(None, operation="SET PROPERTIES", spec=spec)


def insert(table: VersionedTable, rows: DataFrame) -> None:
    """Append rows whose columns are matched by position, whatever their names."""
    names = table.spec().schema.names
    if len(rows.columns) != len(names):
        raise sch.SchemaMismatch(f"{len(rows.columns)} values for {len(names)} columns")
    table.append(rows.toDF(*names))


def append(table: VersionedTable, rows: DataFrame) -> None:
    """Append rows by name; columns that the table lacks are added only if its own option says so."""
    spec = table.spec()
    schema, aligned = sch.align(spec.schema, rows, evolve=spec.properties.get(ACCEPT_NEW_COLUMNS) == "true")
    spec.schema = schema
    table.append(aligned, spec=spec)


def describe_versions(table: VersionedTable) -> DataFrame:
    """(version, columns, properties, num_rows) of every version."""
    reports = []
    for entry in table.commits():
        spec = table.spec(entry["version"])
        pairs = [F.lit(x) for pair in spec.properties.items() for x in pair]
        reports.append(table.read(entry["version"]).agg(
            F.lit(entry["version"]).cast("bigint").alias("version"),
            F.array(*[F.lit(c) for c in spec.schema.names]).alias("columns"),
            (F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")).alias("properties"),
            F.count("*").alias("num_rows"),
        ))
    whole = reports[0]
    for report in reports[1:]:
        whole = whole.unionByName(report)
    return whole
