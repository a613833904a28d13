import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidemark.operators import file_index as fi
from tidemark.plans import commit_log as C
from tidemark.versioned import VersionNotFoundError

CASES = [
    (C.live_files, C.LIVE_FILES_SQL),
    (C.file_statistics, C.FILE_STATISTICS_SQL),
    (C.skipping_report, C.SKIPPING_REPORT_SQL),
    (C.file_size_report, C.FILE_SIZE_REPORT_SQL),
    (C.write_impact, C.WRITE_IMPACT_SQL),
    (C.expire_dry_run, C.EXPIRE_DRY_RUN_SQL),
    (C.extract_add_actions, C.ADD_ACTIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, query, sql):
    folder = request.getfixturevalue(scale)
    assert_same_rows(query(spark, folder), folder, sql)


def _log(spark, lines):
    rows = [(tbl, v, i, line) for i, (tbl, v, line) in enumerate(lines)]
    return spark.createDataFrame(rows, "table_name string, version long, line_no int, line string")


def _add(path, size, date=None, stats=True, change=True):
    pv = f'{{"obs_date":"{date}"}}' if date else "{}"
    st = ',"stats":"{\\"numRecords\\": 5, \\"minValues\\": {\\"value\\": 7.0}}"' if stats else ""
    return (f'{{"add":{{"path":"{path}","partitionValues":{pv},"size":{size},'
            f'"modificationTime":1000,"dataChange":{str(change).lower()}{st}}}}}')


def _remove(path, size, ts):
    return (f'{{"remove":{{"path":"{path}","deletionTimestamp":{ts},"dataChange":true,'
            f'"partitionValues":{{}},"size":{size}}}}}')


def _commit(ts, op="WRITE"):
    return f'{{"commitInfo":{{"timestamp":{ts},"operation":"{op}","operationParameters":{{"version":4,"ok":true}}}}}}'


DAY = 86_400_000


def test_restore_re_adds_and_expiry(spark):
    lines = [
        ("t", 0, _commit(0)), ("t", 0, _add("a", 10)), ("t", 0, _add("b", 20, stats=False)),
        ("t", 1, _commit(DAY)), ("t", 1, _remove("a", 10, DAY)),
        ("t", 2, _commit(2 * DAY, "RESTORE")), ("t", 2, _add("a", 10)),
        ("t", 3, _commit(3 * DAY)), ("t", 3, _remove("b", 20, 3 * DAY)), ("t", 3, _add("c", 5)),
        ("t", 4, _commit(20 * DAY)),
    ]
    log = _log(spark, lines)
    live = {r.path: r.added_version for r in fi.live_files(log).collect()}
    assert live == {"a": 2, "c": 3}
    assert {r.path for r in fi.live_files(log, 1).collect()} == {"b"}
    doomed = {r.path: r.size_bytes for r in fi.expire_candidates(log).collect()}
    assert doomed == {"b": 20}
    report = fi.expire_report(log).collect()[0]
    assert (report.files_deleted, report.bytes_deleted, report.oldest_readable_version) == (1, 20, 3)
    detail = fi.table_detail(log).collect()[0]
    assert detail.num_files == 2 and detail.num_records == 10 and detail.latest_version == 4
    hist = fi.commit_history(log).collect()
    assert [r.version for r in hist] == [4, 3, 2, 1, 0]
    assert hist[0].parameters == {"version": "4", "ok": "true"}
    with pytest.raises(ValueError):
        fi.expire_candidates(log, retention_hours=1)
    # b was removed at day 3; with a retention reaching back past day 3 it is kept.
    assert fi.expire_candidates(log, retention_hours=17 * 24 + 1).count() == 0
    assert fi.expire_candidates(log, retention_hours=1, override=True).count() == 1


def test_files_at_version_rejects_future(spark, sf001):
    with pytest.raises(VersionNotFoundError):
        C.files_at_version(spark, sf001, version=10_000)
    assert C.files_at_version(spark, sf001).count() > 0


def test_key_case_matters(spark):
    log = _log(spark, [("t", 0, '{"Add":{"path":"x","size":1}}'), ("t", 0, _add("y", 2))])
    from tidemark.sources.commit_log import add_actions

    assert [r.path for r in add_actions(log).collect()] == ["y"]
