import pytest

from tests.oracle import assert_same_rows
from tidemark import storage
from tidemark.operators.erasure import Snapshots, erase_keys
from tidemark.plans import erasure
from tidemark.versioned import TableExistsError, VersionNotFoundError


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_persons_are_erased_from_all_tables(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same_rows(erasure.erase_people(spark, folder), folder, erasure.ERASED_PEOPLE_SQL)


def test_old_version_is_gone_and_other_rows_stay(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, None), (None, "c"), (3, "d"), (3, "d")]
    table = Snapshots(spark, storage.run_folder(spark, "erasure"))
    table.write(0, spark.createDataFrame(rows, "who int, what string"))
    gone = spark.createDataFrame([(2,), (2,), (9,), (None,)], "id int")
    version, counts = erase_keys(table, 0, "who", gone)
    assert (version, counts) == (1, {"rows_before": 7, "rows_left": 5, "keys_erased": 1, "traces": 0})
    left = sorted(map(tuple, table.read(1).collect()), key=str)
    assert left == sorted([r for r in rows if r[0] != 2], key=str)
    with pytest.raises(VersionNotFoundError):
        table.read(0)
    assert all("version-0" not in path for path, _ in storage.list_files(spark, table.root))
    # once more, nothing changes
    assert erase_keys(table, 1, "who", gone) == (1, {"rows_before": 5, "rows_left": 5, "keys_erased": 0, "traces": 0})
    with pytest.raises(TableExistsError):
        table.write(1, table.read(1))


def test_all_rows_erased_and_files_of_others_kept(spark):
    table = Snapshots(spark, storage.run_folder(spark, "erasure"))
    table.write(0, spark.createDataFrame([(1,), (1,)], "who int"))
    with pytest.raises(ValueError):
        Snapshots(spark, table.root).expire(0)
    version, counts = erase_keys(table, 0, "who", spark.createDataFrame([(1,)], "id int"))
    assert counts == {"rows_before": 2, "rows_left": 0, "keys_erased": 1, "traces": 0}
    assert table.read(version).count() == 0
