import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck
from tidemark.plans import people as P

CASES = [
    (P.people_with_continent, P.PEOPLE_WITH_CONTINENT_SQL),
    (P.kill_duplicates, P.NAMES_SEEN_ONCE_SQL),
    (P.remove_duplicates_by_key, P.SMALLEST_ID_PER_NAME_SQL),
    (P.mask_first_names, P.MASKED_FIRST_NAMES_SQL),
    (P.people_upsert, P.PEOPLE_UPSERT_SQL),
    (P.partial_update_merge, P.PARTIAL_UPDATE_SQL),
    (P.merge_insert_only, P.MERGE_INSERT_ONLY_SQL),
    (P.merge_star, P.MERGE_STAR_SQL),
    (P.mark_inactive_people, P.MARK_INACTIVE_SQL),
    (P.reconcile_full_outer, P.RECONCILE_SQL),
    (P.delete_and_update_people, P.DELETE_AND_UPDATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, query, sql):
    folder = request.getfixturevalue(scale)
    assert_same_rows(query(spark, folder), folder, sql)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_remove_duplicates_keeps_one_input_row_per_name(spark, request, scale):
    folder = request.getfixturevalue(scale)
    out = P.remove_duplicates(spark, folder)
    src = P.people(spark, folder)
    assert out.count() == src.select("first_name", "last_name").distinct().count()
    assert out.exceptAll(src.distinct()).count() == 0
    again = P.remove_duplicates(spark, folder)
    assert out.exceptAll(again).count() == 0


def test_md5_key_laws(spark):
    # Made-up rows: the pairs that must not collide, and an exact repeat.
    rows = [(None, "a", "x"), ("", "a", "x"), ("ab", "c", None), ("a", "bc", None),
            ("ab", "c", None)]
    df = spark.createDataFrame(rows, "first_name string, last_name string, country string")
    from tidemark.operators.dedup import md5_key

    keys = [r["k"] for r in md5_key(df, ["first_name", "last_name", "country"], "k").collect()]
    assert all(len(k) == 32 and k == k.lower() for k in keys)
    assert keys[0] != keys[1] and keys[2] != keys[3] and keys[2] == keys[4]


def test_merge_moves_stock_between_shelves(spark):
    """Deliveries raise stock, recalls remove articles, returns of unknown articles are ignored."""
    from tidemark.operators import merge as mg
    from tidemark.operators.merge import s, t

    target = spark.range(100, 140).selectExpr("id AS article", "id % 7 AS stock", "concat('shelf ', id % 4) AS shelf")
    source = spark.range(130, 160).selectExpr(
        "id AS article", "10L AS pieces",
        "CASE WHEN id % 5 = 0 THEN 'recall' WHEN id % 5 = 1 THEN 'return' ELSE 'delivery' END AS kind")
    merged = mg.merge(
        target, source, ["article"],
        matched=[mg.delete(s("kind") == "recall"), mg.update({"stock": t("stock") + s("pieces")})],
        not_matched=[mg.insert({"article": s("article"), "stock": s("pieces"), "shelf": F.lit("new")},
                               s("kind") == "delivery")],
    )
    want = {(i, i % 7, f"shelf {i % 4}") for i in range(100, 130)}
    want |= {(i, i % 7 + 10, f"shelf {i % 4}") for i in range(130, 140) if i % 5}
    want |= {(i, 10, "new") for i in range(140, 160) if i % 5 > 1}
    assert {tuple(r) for r in mg.apply(merged).collect()} == want


def test_merge_rejects_ambiguous_source(spark):
    from tidemark.operators import merge as mg
    from tidemark.operators.merge import s

    target = spark.createDataFrame([(1, "a")], "id long, v string")
    source = spark.createDataFrame([(1, "b"), (1, "c")], "id long, v string")
    with pytest.raises(mg.AmbiguousMergeError):
        mg.merge(target, source, ["id"], matched=[mg.update({"v": s("v")})])


def test_duplicates_by_group_size(spark):
    from tidemark.operators import dedup

    # Group g has g rows; a null is a value like any other.
    rows = [(10 * g + k, f"street {g}" if g != 3 else None, g % 2 == 0) for g in range(1, 6) for k in range(g)]
    df = spark.createDataFrame(rows[::-1], "plot int, street string, even boolean")
    keys = ["street", "even"]
    assert [r.plot for r in dedup.kill_duplicates(df, keys).collect()] == [10]
    kept = dedup.remove_duplicates_by_key(df, keys, "plot")
    assert sorted(r.plot for r in kept.collect()) == [10, 20, 30, 40, 50]
