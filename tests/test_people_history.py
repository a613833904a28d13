import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidemark import storage
from tidemark.history import History
from tidemark.plans import people_history as H
from tidemark.versioned import VersionNotFoundError


@pytest.fixture(scope="module")
def versions(spark, sf001):
    return H.build_people_versions(spark, sf001)


def same(one, two):
    return one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_all_batches_match_sql(spark, sf001, versions):
    assert_same_rows(versions.read(), sf001, H.PEOPLE_AFTER_ALL_BATCHES_SQL)
    assert_same_rows(versions.read(12), sf001, H.PEOPLE_AFTER_BATCH_12_SQL)
    with pytest.raises(VersionNotFoundError):
        versions.read(25)


@pytest.mark.parametrize("query,sql", [
    (H.merge_on_read_people, H.PEOPLE_AFTER_ALL_BATCHES_SQL), (H.country_totals_from_feed, H.COUNTRY_TOTALS_SQL),
    (H.people_restore, H.PEOPLE_AFTER_BATCH_5_SQL), (H.branch_people, H.PEOPLE_BRANCH_SQL),
    (H.copy_people_table, H.PEOPLE_AFTER_ALL_BATCHES_SQL), (H.expire_people_versions, H.PEOPLE_AFTER_EXPIRY_SQL),
    (H.purchases_by_past_country, H.PURCHASES_BY_PAST_COUNTRY_SQL), (H.trial_batches_on_branch, H.TRIAL_BATCHES_SQL),
])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, query, sql):
    folder = request.getfixturevalue(scale)
    assert_same_rows(query(spark, folder), folder, sql)


def test_restart_gives_same_result(spark, sf001, versions):
    root = storage.run_folder(spark, "restart")
    people, changes = H.people(spark, sf001), H.changes(spark, sf001)
    first = H.apply_change_batches_to(History(spark, root), people, changes, stop_after=7)
    assert first.latest_version() == 7
    for _ in range(2):
        resumed = H.apply_change_batches_to(History(spark, root), people, changes)
        assert resumed.latest_version() == 24 and same(resumed.read(), versions.read())


def test_a_batch_writes_only_what_it_changes(versions):
    counts = {v.version: v.num_inserted + v.num_updated + v.num_deleted for v in versions.versions()[1:]}
    stored = versions.changes(1, 24).groupBy("version").count().collect()
    assert {r["version"]: r["count"] for r in stored} == {v: n for v, n in counts.items() if n}


def test_full_feed_agrees_with_comparing_versions(spark, sf0001):
    table = H.build_people_versions(spark, sf0001)
    states = [{r.id: tuple(r) for r in table.read(v).collect()} for v in range(25)]
    want = set()
    for v in range(1, 25):
        for key in states[v - 1].keys() | states[v].keys():
            old, new = states[v - 1].get(key), states[v].get(key)
            if old != new:
                kinds = [(new, "insert")] if old is None else [(old, "delete")] if new is None else [
                    (old, "update_preimage"), (new, "update_postimage")]
                want |= {(*row, kind, v) for row, kind in kinds}
    assert {tuple(r) for r in H.people_change_feed_full(spark, sf0001).collect()} == want


def test_replay_refuses_a_feed_that_does_not_fit(versions):
    feed = versions.change_feed(1, 24)
    with pytest.raises(Exception, match="doesn't fit"):
        H.replayed(versions.read(0), feed.where("_commit_version != 3")).write.format("noop").mode("overwrite").save()


def test_history_counts_match_the_feed(spark, sf001, versions):
    hist = {r.version: r for r in H.people_version_history(spark, sf001).collect()}
    assert sorted(hist) == list(range(25))
    assert hist[0].num_inserted == versions.read(0).count()
    feed = versions.change_feed(1, 24).groupBy("_commit_version", "_change_type").count()
    counts = {(r[0], r[1]): r[2] for r in feed.collect()}
    for v in range(1, 25):
        assert hist[v].batch_id == v
        assert hist[v].num_inserted == counts.get((v, "insert"), 0)
        assert hist[v].num_deleted == counts.get((v, "delete"), 0)
        assert hist[v].num_updated == counts.get((v, "update_postimage"), 0)


def test_totals_take_a_version_once(spark, sf0001):
    table = H.build_people_versions(spark, sf0001, stop_after=9)
    totals = H.CountryTotals(spark, f"{table.root}-totals")
    totals.refresh(table)
    H.apply_change_batches_to(table, H.people(spark, sf0001), H.changes(spark, sf0001))
    totals.refresh(table)
    feed = table.change_feed(11, 12)
    sign = F.when(F.col("_change_type").isin("insert", "update_postimage"), 1).otherwise(-1)
    totals.add(feed, sign, F.col("_commit_version"))
    assert_same_rows(totals.read(), sf0001, H.COUNTRY_TOTALS_SQL)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_scd2_matches_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same_rows(H.scd2_people(spark, folder), folder, H.SCD2_SQL)


def test_scd2_follows_each_change_of_tariff(spark):
    import datetime as dt

    from tidemark.operators import scd2

    # Meter m changes its tariff on every m-th day; reporting the same tariff again changes nothing.
    day = [dt.datetime(2023, 5, 1) + dt.timedelta(days=d) for d in range(13)]
    meters = spark.createDataFrame([(m, "T0", day[0]) for m in (2, 3, 5)], "meter int, tariff string, since timestamp")
    reports = [(m, f"T{d // m}", day[d]) for m in (2, 3, 5, 6) for d in range(1, 13)]
    changes = spark.createDataFrame(reports, "meter int, tariff string, at timestamp")
    versions, _ = scd2.history(meters, changes, "meter", ["tariff"], "since", "at")
    got = {(r.meter, r.tariff, r.effective_time, r.end_time, r.is_current) for r in versions.collect()}
    want = set()
    for m in (2, 3, 5, 6):
        starts = [1 if m == 6 else 0, *range(m, 13, m)]
        ends = [*starts[1:], None]
        want |= {(m, f"T{k}", day[a], None if b is None else day[b], b is None)
                 for k, (a, b) in enumerate(zip(starts, ends, strict=True))}
    assert got == want
