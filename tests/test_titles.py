"""Title-body parsing and catalog views against SQL over the same tables."""

import os

import pytest
from helpers import assert_same_rows, data_root, duckdb_rows
from recoforge.plans import reference_sql as ref
from recoforge.plans import titles as pt

CASES = [
    ("parse_title_payloads", ref.PARSE_TITLE_PAYLOADS_SQL, pt.parse_title_payloads),
    ("title_versions", ref.TITLE_VERSIONS_SQL, pt.title_versions),
    ("lookup_titles_by_id", ref.LOOKUP_TITLES_BY_ID_SQL, pt.lookup_titles_by_id),
    ("title_cards", ref.TITLE_CARDS_SQL, pt.title_cards),
    ("title_tag_text", ref.TITLE_TAG_TEXT_SQL, pt.title_tag_text),
    ("top_rated", ref.TOP_RATED_SQL, pt.top_rated),
    ("airing_now", ref.AIRING_NOW_SQL, pt.airing_now),
    ("browse_by_mood", ref.BROWSE_BY_MOOD_SQL, pt.browse_by_mood),
    ("search_titles", ref.SEARCH_TITLES_SQL, pt.search_titles),
    ("complete_catalog", ref.COMPLETE_CATALOG_SQL, pt.complete_catalog),
    ("search_option_labels", ref.SEARCH_OPTION_LABELS_SQL, pt.search_option_labels),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
def test_title_jobs_match_sql(spark, folder, name, sql, job):
    data_dir = os.path.join(data_root(), folder)
    cols, rows = duckdb_rows(data_dir, sql)
    assert_same_rows(job(spark, data_dir), rows, columns=cols)
