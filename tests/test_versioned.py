import pytest

from tidemark import storage
from tidemark.operators.tombstones import Tombstones
from tidemark.versioned import VersionedTable


@pytest.fixture
def berths(spark):
    """Twelve ships at three quays, four each."""
    table = VersionedTable(spark, storage.run_folder(spark, "berths"))
    ships = spark.range(12).selectExpr("id AS ship", "id % 3 AS quay", "id * 10 AS tons")
    table.create(ships, partition_by=["quay"])
    return table


def ships(table, version=None):
    return sorted(r.ship for r in table.read(version).collect())


def test_soft_deletes_add_up_and_a_purge_keeps_the_rest(spark, berths):
    deleted = Tombstones(berths, "ship")
    assert deleted.purge() == [] and berths.latest_version() == 0
    for keys in ([1, 4], [4, 7, 99], [1, 4]):
        deleted.add(spark.createDataFrame([(k,) for k in keys], "ship bigint"))
    left = [0, 2, 3, 5, 6, 8, 9, 10, 11]
    assert sorted(r.ship for r in deleted.visible().collect()) == left and len(ships(berths)) == 12
    assert deleted.purge() == [(1,)]
    assert ships(berths) == left and len(ships(berths, 0)) == 12


def test_read_filter_does_not_grow_with_appends(spark, berths):
    berths.replace_partitions(berths.read().where("quay = 1 AND ship > 4"), [(1,)], operation="TRIM")
    before = berths.live_filter(*berths._live(1))
    for _ in range(3):
        berths.append(berths.read().where("quay = 2").limit(1))
    assert berths.live_filter(*berths._live(4)) == before
    assert len(ships(berths)) == 10 + 3
