"""Title and pick bodies with awkward shapes parse without failing the job."""

import datetime as dt

from recoforge import schemas
from recoforge.sources import payloads

T0 = dt.datetime(2026, 1, 1)

# Made-up response bodies: huge and fractional numbers, nulls, wrong types,
# truncated text and an error page.
TITLE_BODIES = [
    (1, "anime", 5, T0, 200, '{"data": {"mal_id": 5, "title": "A", "members": 1e30, '
                             '"year": 2.5e12, "episodes": 0, "score": 0, "genres": null}}'),
    (2, "top", None, T0, 200, '{"data": [{"mal_id": 6.5}, {"mal_id": 7, "themes": '
                              '[{"mal_id": 1e40, "name": "X"}]}, 3, null]}'),
    (3, "anime", 8, T0, 200, '{"data": {"mal_id": 8, "title": "B"'),
    (4, "anime", 9, T0, 500, '<html>error</html>'),
    (5, "anime", 10, T0, 200, '{"data": null}'),
    (6, "anime", 11, T0, 200, '{"data": "{\\"mal_id\\": 11}"}'),  # text that looks like a title
]


def test_awkward_title_bodies(spark):
    df = spark.createDataFrame(TITLE_BODIES, schemas.TITLE_PAYLOADS)
    versions, quarantine = payloads.parse_title_payloads(df)
    got = {r.mal_id: r for r in payloads.current_titles(versions).collect()}
    assert set(got) == {5, 7}
    assert got[5].members is None and got[5].year is None
    assert got[5].episodes == 0 and got[5].score == 0.0 and got[5].genres == []
    assert got[7].themes[0].mal_id is None and got[7].themes[0].name == "X"
    reasons = {r.payload_id: r.reason for r in quarantine.collect()}
    assert reasons == {3: "malformed_json", 4: "bad_status", 5: "missing_data", 6: "unexpected_data"}


def test_awkward_pick_bodies(spark):
    rows = [
        (1, 5, T0, 200, '{"data": [{"entry": {"mal_id": 9}, "votes": 3}, {"entry": {}}, '
                        '{"entry": {"mal_id": 2.5}}, 7, {"entry": {"mal_id": 9e30}}]}'),
        (2, 5, T0 - dt.timedelta(days=1), 200, '{"data": [{"entry": {"mal_id": 1}}]}'),
        (3, 6, T0, 429, '{"status": 429}'),
        (4, 7, T0, 200, '{"data": {"entry": 1}}'),
        (5, 7, T0, 200, '{"data" : "[1, 2]"}'),
    ]
    df = spark.createDataFrame(rows, schemas.PICK_PAYLOADS)
    lists, quarantine = payloads.parse_pick_payloads(df)
    edges = sorted(tuple(r) for r in payloads.pick_edges(payloads.current_pick_lists(lists))
                   .collect())
    assert edges == [(5, 0, 9, 3), (5, 1, None, None), (5, 2, None, None), (5, 3, None, None),
                     (5, 4, None, None)]
    assert {r.payload_id: r.reason for r in quarantine.collect()} == {
        3: "bad_status", 4: "unexpected_data", 5: "unexpected_data"}
