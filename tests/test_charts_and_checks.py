"""Weekly charts, unanswered searches, typed rankings, the CSV round trip and
id-keyed recommendations, each against a plain Python version."""

import datetime as dt
import re
from collections import defaultdict
from recoforge.plans import profiles, titles
from recoforge.sources.tables import read_table


def test_weekly_chart(spark, sf001):
    users = defaultdict(lambda: defaultdict(set))
    rows = read_table(spark, sf001, "ratings").selectExpr(
        "user_id", "anime_id", "unix_micros(updated_at) as at").collect()
    for user, title, at in rows:
        day = dt.date(1970, 1, 1) + dt.timedelta(days=at // 86_400_000_000)
        users[day - dt.timedelta(days=day.weekday())][title].add(user)
    ranks = {week: {t: i + 1 for i, t in enumerate(sorted(by, key=lambda t: (-len(by[t]), t)))}
             for week, by in users.items()}
    want = {(week, rank, t, len(users[week][t]),
             ranks.get(week - dt.timedelta(days=7), {}).get(t))
            for week, by in ranks.items() for t, rank in by.items() if rank <= 10}
    got = [tuple(r) for r in profiles.weekly_popular_titles(spark, sf001).collect()]
    assert len(got) == len(want) and set(got) == want


def test_unanswered_searches(spark, sf001):
    current = [(t.lower(), sfw) for t, sfw in titles.titles(spark, sf001).where(
        "title is not null").select("title", "sfw").collect()]
    asked = defaultdict(dict)
    for r in read_table(spark, sf001, "seed_requests").where(
            "kind in ('search', 'community', 'similar')").collect():
        if (r.query_text or "").strip():
            asked[r.query_text.strip().lower()][r.request_id] = r.requested_at
    want = {(q, len(by), min(by.values()), max(by.values()), sum(q in t for t, _ in current))
            for q, by in asked.items() if not any(q in t and sfw for t, sfw in current)}
    got = [tuple(r) for r in titles.unanswered_searches(spark, sf001).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_catalog_csv_loses_nothing(spark, sf001):
    got = profiles.catalog_sample_round_trip(spark, sf001).collect()
    assert [r.column_name for r in got] == [
        "anime_id", "name", "genre", "type", "episodes", "rating", "members"]
    assert all(r.n_rows == r.n_read > 0 and r.n_changed == 0 for r in got)
