"""Similar-titles pool against a per-request refit in SQL."""

import os

import pytest
from helpers import assert_same_rows, data_root, duckdb_rows

from recoforge.plans import reference_sql as ref
from recoforge.plans import similar as ps

CASES = [
    ("recommend_similar_pool", ref.RECOMMEND_SIMILAR_POOL_SQL, ps.recommend_similar_pool),
    ("similar_pool_summary", ref.SIMILAR_POOL_SUMMARY_SQL, ps.similar_pool_summary),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
def test_similar_jobs_match_sql(spark, folder, name, sql, job):
    data_dir = os.path.join(data_root(), folder)
    cols, rows = duckdb_rows(data_dir, sql)
    assert_same_rows(job(spark, data_dir), rows, columns=cols)


@pytest.mark.parametrize("job", [ps.recommend_similar_pool, ps.similar_pool_summary])
def test_scores_are_not_computed_again_while_ranking(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") < 40
