import pytest
from pyspark.sql import functions as F
from tidemark import storage
from tidemark.operators import definition, rules
from tidemark.operators import schema as sch
from tidemark.versioned import VersionedTable, WriteRejectedError


def _t(spark, df, **kw):
    t = VersionedTable(spark, storage.run_folder(spark, "fixture"))
    t.create(df, **kw)
    return t


def test_every_write_is_checked(spark):
    tanks = spark.range(8).selectExpr("id AS tank", "id * 12.5D AS level", "id % 2 AS site")
    rule = {"level": "level <= 100"}
    t = _t(spark, tanks.withColumn("label", F.expr("concat('tank ', tank)")), partition_by=["site"],
           constraints=rule, generated={"label": "concat('tank ', tank)"})
    refused = [
        tanks.withColumn("level", F.lit(100.5)),
        tanks.withColumn("colour", F.lit("red")),
        tanks.withColumn("level", F.lit("full")),
        tanks.withColumn("label", F.lit("tank 1")),
    ]
    for rows in refused:
        for write in (t.append, t.overwrite, lambda r: t.replace_partitions(r, [(0,), (1,)], operation="WRITE"),
                      lambda r: t.append_batches(r, "tank")):
            with pytest.raises((rules.ConstraintViolation, WriteRejectedError)):
                write(rows)
    with pytest.raises(WriteRejectedError):
        t.append_batches(tanks.withColumn("load", F.lit(None).cast("int")), "load")
    assert t.latest_version() == 0 and t.read().count() == 8
    t.append(tanks.drop("level"))
    assert t.read().where("level IS NULL AND label = concat('tank ', tank)").count() == 8


def test_partition_overwrite_refuses_other_columns(spark):
    from tidemark.plans.readings import overwrite_partitions

    t = _t(spark, spark.range(6).selectExpr("id", "id % 3 AS part"), partition_by=["part"])
    new = spark.createDataFrame([(5, 2)], "id long, part long")
    with pytest.raises(WriteRejectedError):
        overwrite_partitions(t, new, F.col("id") >= 4)
    overwrite_partitions(t, new, F.col("part") == 2)
    assert sorted(r.id for r in t.read().collect()) == [0, 1, 3, 4, 5]


def test_reading_lines_refuse_trailing_text_and_zones(spark):
    line = '{"sensor": "s", "obs_ts": "2024-02-03T10:00:00%s"}%s'
    cases = [("", "", True), (".5", " ", True), ("", " x", False), ("", "{}", False), ("", ",{}", False),
             ("+05:00", "", False), ("Z", "", False), (" Europe/Rome", "", False)]
    df = spark.createDataFrame([(i, line % c[:2]) for i, c in enumerate(cases)], "i int, line string")
    got = {r.i: r.reason is None for r in rules.parse_reading_lines(df).collect()}
    assert got == {i: c[2] for i, c in enumerate(cases)}


def test_schema_fixture(spark):
    base = spark.createDataFrame([("a", 1)], "first_name string, age long")
    extra = spark.createDataFrame([("b", 2, "X")], "FIRST_NAME string, age long, country string")
    with pytest.raises(sch.SchemaMismatch):
        sch.align(base.schema, extra, evolve=False)
    schema, rows = sch.align(base.schema, extra, evolve=True)
    assert [f.name for f in schema.fields] == ["first_name", "age", "country"]
    assert rows.collect()[0].first_name == "b"
    clash = spark.createDataFrame([("b", 2.5)], "first_name string, age double")
    with pytest.raises(sch.SchemaMismatch):
        sch.align(base.schema, clash, evolve=True)


def test_insert_by_position_refuses_what_does_not_fit(spark):
    table = VersionedTable(spark, storage.run_folder(spark, "fixture"))
    definition.create(table, "berth int NOT NULL, ship string")
    definition.insert(table, spark.createDataFrame([(4, None)], "a int, b string"))
    for row, kind in [((None, "x"), "a int, b string"), ((1,), "a int"), (("x", 1), "a string, b int")]:
        with pytest.raises((rules.ConstraintViolation, WriteRejectedError, sch.SchemaMismatch)):
            definition.insert(table, spark.createDataFrame([row], kind))
    assert [tuple(r) for r in table.read().collect()] == [(4, None)]
