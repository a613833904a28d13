import pytest

from tests.oracle import assert_same_rows
from tidemark.plans import h2o

CASES = [
    (h2o.agg_group_sum_id1, h2o.SUM_V1_BY_ID1_SQL),
    (h2o.agg_filter_group, h2o.SUM_V1_BY_ID2_FOR_HOT_ID1_SQL),
    (h2o.agg_selective_id1, h2o.SUM_V1_FOR_ONE_ID1_SQL),
    (h2o.agg_selective_id2, h2o.SUM_V1_FOR_ONE_ID2_SQL),
    (h2o.agg_selective_both, h2o.SUM_V1_FOR_ID1_AND_ID2_SQL),
    (h2o.agg_range_two_keys, h2o.SUM_V1_BY_ID1_ID2_IN_RANGE_SQL),
    (h2o.top_groups_by_mean, h2o.TOP_ID1_BY_MEAN_V3_SQL),
    (h2o.table_totals, h2o.WHOLE_TABLE_TOTALS_SQL),
    (h2o.count_per_group, h2o.COUNT_PER_ID4_SQL),
    (h2o.unique_v3_values, h2o.V3_SEEN_ONCE_SQL),
    (h2o.point_lookup_v3, h2o.POINT_LOOKUP_V3_SQL),
    (h2o.top_rows_v3, h2o.TOP_ROWS_BY_V3_SQL),
    (h2o.distinct_id2, h2o.DISTINCT_ID2_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, query, sql):
    folder = request.getfixturevalue(scale)
    assert_same_rows(query(spark, folder), folder, sql)


def test_distinct_id2_prunes_and_pushes(spark, sf001):
    plan = h2o.distinct_id2(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(v2), GreaterThanOrEqual(v2,10)]" in plan
    assert "ReadSchema: struct<id2:string,v2:int>" in plan


def test_point_lookup_pushes_equality(spark, sf001):
    plan = h2o.point_lookup_v3(spark, sf001, 1.5)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(v3,1.5)" in plan
