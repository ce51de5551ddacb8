"""Plain-SQL statements of what the jobs compute, for cross-checking.

Each constant is a self-contained query over the input tables registered
as views under their own names (``anime``, ``ratings``, ``title_payloads``,
...). They are written for DuckDB and compute the same result by the most
direct route (dense candidate lists, no blocking, no lazy zero fill), so a
test can compare a Spark job with an independent evaluation.
"""

from recoforge.functions.text import ENGLISH_STOP_WORDS

# Cleaned catalog and ratings, and the collaborative matrix, as CTEs.
_CLEAN = """
clean_catalog AS (
  SELECT DISTINCT anime_id, name, genre, type, episodes, rating, members FROM anime
  WHERE anime_id IS NOT NULL AND name IS NOT NULL AND genre IS NOT NULL AND type IS NOT NULL
    AND episodes IS NOT NULL AND rating IS NOT NULL AND members IS NOT NULL),
clean_ratings AS (
  SELECT user_id, anime_id, CASE WHEN rating = -1 THEN NULL ELSE rating END AS rating, updated_at
  FROM (SELECT DISTINCT user_id, anime_id, rating, updated_at FROM ratings)),
joined AS (
  SELECT r.user_id, r.anime_id, r.rating AS rating_user, r.updated_at, c.name, c.genre, c.type,
         c.episodes, c.rating, c.members
  FROM clean_ratings r JOIN clean_catalog c ON r.anime_id = c.anime_id)"""

_MATRIX = _CLEAN + """,
means AS (
  SELECT user_id, name, avg(rating_user) AS mean_rating FROM joined
  WHERE rating_user IS NOT NULL AND user_id <= 10000 GROUP BY user_id, name),
stats AS (
  SELECT user_id, name, mean_rating, avg(mean_rating) OVER w AS mu,
         max(mean_rating) OVER w - min(mean_rating) OVER w AS spread
  FROM means WINDOW w AS (PARTITION BY user_id)),
cells AS (
  SELECT user_id, name, z FROM (
    SELECT user_id, name, CASE WHEN spread = 0 THEN 0.0 ELSE (mean_rating - mu) / spread END AS z
    FROM stats) WHERE z <> 0),
norms AS (SELECT name, sqrt(sum(z * z)) AS norm FROM cells GROUP BY name),
dots AS (
  SELECT a.name AS src, b.name AS dst, sum(a.z * b.z) AS dot
  FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.name <> b.name GROUP BY 1, 2),
sims AS (
  SELECT src, dst, dot / (ns.norm * nd.norm) AS similarity
  FROM dots JOIN norms ns ON ns.name = src JOIN norms nd ON nd.name = dst),
universe AS (SELECT DISTINCT name FROM means)"""

CLEAN_CATALOG_SQL = "WITH" + _CLEAN + "\nSELECT * FROM clean_catalog"

CLEAN_RATINGS_SQL = "WITH" + _CLEAN + "\nSELECT * FROM clean_ratings"

JOIN_RATINGS_CATALOG_SQL = "WITH" + _CLEAN + "\nSELECT * FROM joined"

USER_TITLE_MEAN_RATINGS_SQL = "WITH" + _MATRIX + "\nSELECT * FROM means"

NORMALIZED_RATING_CELLS_SQL = "WITH" + _MATRIX + "\nSELECT * FROM cells"

RATING_MATRIX_SHAPE_SQL = "WITH" + _MATRIX + """
SELECT 'users' AS metric, CAST(count(DISTINCT user_id) AS BIGINT) AS value FROM means
UNION ALL SELECT 'titles', CAST(count(DISTINCT name) AS BIGINT) FROM means
UNION ALL SELECT 'users_nonzero', CAST(count(DISTINCT user_id) AS BIGINT) FROM cells
UNION ALL SELECT 'cells_nonzero', CAST(count(*) AS BIGINT) FROM cells"""

ITEM_SIMILARITY_SQL = "WITH" + _MATRIX + """
SELECT src AS src_name, dst AS dst_name, similarity FROM sims"""

# Dense ranking: every other universe name is a candidate, absent pairs 0.
_NAME_NEIGHBOURS = """,
candidates AS (
  SELECT s.name AS seed, u.name AS neighbour, coalesce(x.similarity, 0.0) AS similarity
  FROM universe s JOIN universe u ON u.name <> s.name
  LEFT JOIN sims x ON x.src = s.name AND x.dst = u.name),
ranked AS (
  SELECT seed, neighbour, similarity,
         row_number() OVER (PARTITION BY seed ORDER BY round(similarity, 6) DESC, neighbour) AS rk
  FROM candidates)"""

ITEM_NEIGHBOURS_COLLABORATIVE_SQL = "WITH" + _MATRIX + _NAME_NEIGHBOURS + """
SELECT seed AS name, CAST(rk AS INT) AS rank, neighbour, similarity FROM ranked WHERE rk <= 10"""

RECOMMEND_COLLABORATIVE_SQL = "WITH" + _MATRIX + _NAME_NEIGHBOURS + """,
reqs AS (SELECT DISTINCT request_id, seed_name FROM seed_requests WHERE kind = 'collaborative')
SELECT q.request_id, CAST(r.rk AS INT) AS rank, r.neighbour AS name, r.similarity,
       round_even(r.similarity * 100, 2) AS match_pct
FROM reqs q JOIN ranked r ON r.seed = q.seed_name WHERE r.rk <= 10"""

# Content model: tokens, TF-IDF and dense title-by-title scores.
_STOP_LIST = "[" + ", ".join(f"'{w}'" for w in sorted(set(ENGLISH_STOP_WORDS))) + "]"

_CONTENT_BODY = """,
toks AS (
  SELECT anime_id, unnest(regexp_extract_all(lower(genre), '[\\p{L}\\p{N}_]{2,}')) AS token
  FROM clean_catalog),
counts AS (
  SELECT anime_id, token, CAST(count(*) AS INT) AS count FROM toks
  WHERE NOT list_contains(""" + _STOP_LIST + """, token) GROUP BY anime_id, token),
n_docs AS (SELECT count(*) AS n FROM clean_catalog),
idf AS (
  SELECT token, ln((1 + max(n)) / (1 + count(DISTINCT anime_id))) + 1 AS idf
  FROM counts, n_docs GROUP BY token),
raw AS (SELECT anime_id, c.token AS term, c.count * idf AS raw FROM counts c JOIN idf USING (token)),
weights AS (
  SELECT anime_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY anime_id)) AS weight FROM raw),
pairs AS (
  SELECT a.anime_id AS src_id, b.anime_id AS dst_id, sum(a.weight * b.weight) AS similarity
  FROM weights a JOIN weights b ON a.term = b.term AND a.anime_id <> b.anime_id
  GROUP BY 1, 2 HAVING sum(a.weight * b.weight) > 1e-12),
id_candidates AS (
  SELECT s.anime_id AS seed, c.anime_id AS neighbour, coalesce(p.similarity, 0.0) AS similarity
  FROM clean_catalog s JOIN clean_catalog c ON c.anime_id <> s.anime_id
  LEFT JOIN pairs p ON p.src_id = s.anime_id AND p.dst_id = c.anime_id),
id_ranked AS (
  SELECT seed, neighbour, similarity,
         row_number() OVER (PARTITION BY seed ORDER BY round(similarity, 6) DESC, neighbour) AS rk
  FROM id_candidates)"""

_CONTENT = _CLEAN + _CONTENT_BODY

GENRE_TOKENS_SQL = "WITH" + _CONTENT + "\nSELECT * FROM counts"

TFIDF_WEIGHTS_SQL = "WITH" + _CONTENT + "\nSELECT * FROM weights"

CONTENT_SIMILARITY_PAIRS_SQL = "WITH" + _CONTENT + "\nSELECT * FROM pairs"

ITEM_NEIGHBOURS_CONTENT_SQL = "WITH" + _CONTENT + """
SELECT seed AS anime_id, CAST(rk AS INT) AS rank, neighbour AS neighbour_id, similarity
FROM id_ranked WHERE rk <= 10"""

_RESOLVE = """,
typed AS (
  SELECT DISTINCT seed_name FROM seed_requests
  WHERE kind IN ('collaborative', 'content') AND seed_name IS NOT NULL),
resolved AS (
  SELECT t.seed_name, min(c.anime_id) AS anime_id, CAST(count(DISTINCT c.anime_id) AS BIGINT) AS n_ids
  FROM typed t LEFT JOIN clean_catalog c ON c.name = t.seed_name GROUP BY t.seed_name)"""

RESOLVE_SEED_NAMES_SQL = "WITH" + _CLEAN + _RESOLVE + "\nSELECT * FROM resolved"

RECOMMEND_CONTENT_SQL = "WITH" + _CONTENT + _RESOLVE + """,
reqs AS (SELECT DISTINCT request_id, seed_name FROM seed_requests WHERE kind = 'content')
SELECT q.request_id, CAST(r.rk AS INT) AS rank, r.neighbour AS anime_id, c.name, r.similarity
FROM reqs q JOIN resolved s ON s.seed_name = q.seed_name
JOIN id_ranked r ON r.seed = s.anime_id JOIN clean_catalog c ON c.anime_id = r.neighbour
WHERE r.rk <= 10"""

# Title bodies: versions of good bodies, current record per id.
_TITLES = """
good AS (
  SELECT payload_id, fetched_at, body FROM title_payloads
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.data') IN ('OBJECT', 'ARRAY')),
elems AS (
  SELECT payload_id, fetched_at, 0 AS pos, json_extract(body, '$.data') AS e FROM good
  WHERE json_type(body, '$.data') = 'OBJECT'
  UNION ALL
  SELECT payload_id, fetched_at, CAST(u.i - 1 AS INT) AS pos, u.e FROM good,
    unnest(json_extract(body, '$.data[*]')) WITH ORDINALITY AS u(e, i)
  WHERE json_type(body, '$.data') = 'ARRAY'),
versions AS (
  SELECT CAST(json_extract(e, '$.mal_id') AS DOUBLE) AS mid,
         json_extract_string(e, '$.title') AS title, json_extract_string(e, '$.type') AS type,
         CASE WHEN json_type(e, '$.synopsis') = 'VARCHAR' THEN json_extract_string(e, '$.synopsis') END AS synopsis,
         CAST(CAST(json_extract(e, '$.year') AS DOUBLE) AS INT) AS year,
         json_extract_string(e, '$.season') AS season,
         CAST(json_extract(e, '$.score') AS DOUBLE) AS score,
         CAST(CAST(json_extract(e, '$.episodes') AS DOUBLE) AS INT) AS episodes,
         CAST(CAST(json_extract(e, '$.members') AS DOUBLE) AS BIGINT) AS members,
         json_extract_string(e, '$.status') AS status,
         json_extract_string(e, '$.url') AS url,
         json_extract_string(e, '$.images.jpg.large_image_url') AS image_url,
         coalesce(from_json(json_extract(e, '$.genres'), '[{"mal_id":"BIGINT","name":"VARCHAR"}]'), []) AS genres,
         coalesce(from_json(json_extract(e, '$.themes'), '[{"mal_id":"BIGINT","name":"VARCHAR"}]'), []) AS themes,
         NOT coalesce(starts_with(json_extract_string(e, '$.rating'), 'Rx'), false) AS sfw,
         fetched_at, payload_id, pos
  FROM elems
  WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.mal_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
good_versions AS (
  SELECT CAST(mid AS BIGINT) AS mal_id, * EXCLUDE (mid) FROM versions WHERE mid = floor(mid)),
titles AS (
  SELECT mal_id, title, year, season, score, episodes, members, status, url, image_url, genres,
         themes, sfw, fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY mal_id
                                     ORDER BY fetched_at DESC, payload_id DESC, pos) AS rn
        FROM good_versions) WHERE rn = 1)"""

PARSE_TITLE_PAYLOADS_SQL = "WITH" + _TITLES + "\nSELECT * FROM titles"

TITLE_VERSIONS_SQL = "WITH" + _TITLES + """
SELECT mal_id, payload_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY mal_id ORDER BY fetched_at, payload_id) AS valid_to,
       score, members
FROM (SELECT *, row_number() OVER (PARTITION BY mal_id, payload_id ORDER BY pos) AS rn
      FROM good_versions) WHERE rn = 1"""

LOOKUP_TITLES_BY_ID_SQL = "WITH" + _TITLES + """
SELECT q.request_id, t.mal_id, t.title, t.year, t.score
FROM (SELECT DISTINCT request_id, seed_id FROM seed_requests WHERE seed_id IS NOT NULL) q
JOIN titles t ON t.mal_id = q.seed_id"""

TITLE_CARDS_SQL = "WITH" + _TITLES + """
SELECT mal_id, coalesce(image_url, '') AS image_url, coalesce(title, 'Unknown') AS title,
       CASE WHEN score IS NULL OR score = 0 THEN NULL ELSE CAST(score AS VARCHAR) END AS score_text,
       CASE WHEN episodes IS NULL OR episodes = 0 THEN '?' ELSE CAST(episodes AS VARCHAR) END
         AS episodes_text,
       array_to_string(list_transform(genres[1:2], lambda g: g.name), ', ') AS genres_text,
       coalesce(url, '#') AS url
FROM titles"""

TITLE_TAG_TEXT_SQL = "WITH" + _TITLES + """
SELECT mal_id, CASE WHEN len(names) = 0 THEN 'unknown' ELSE array_to_string(names, ' ') END AS tag_text
FROM (SELECT mal_id, list_filter(list_concat(list_transform(genres, lambda g: g.name),
                                             list_transform(themes, lambda t: t.name)),
                                 lambda x: x IS NOT NULL) AS names FROM titles)"""

_TOP = """,
top AS (
  SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, mal_id) AS INT) AS rank,
         mal_id, title, score
  FROM titles QUALIFY rank <= 50)"""

TOP_RATED_SQL = "WITH" + _TITLES + _TOP + "\nSELECT * FROM top"

AIRING_NOW_SQL = "WITH" + _TITLES + """,
popular AS (
  SELECT *, row_number() OVER (ORDER BY members DESC NULLS LAST, mal_id) AS prank
  FROM titles WHERE year = 2026 AND season = 'fall' QUALIFY prank <= 25)
SELECT CAST(row_number() OVER (ORDER BY coalesce(score, 0) DESC, prank) AS INT) AS rank,
       mal_id, title, score, members
FROM popular"""

BROWSE_BY_MOOD_SQL = "WITH" + _TITLES + """,
tagged AS (
  SELECT DISTINCT t.mal_id, t.title, t.score, g.mal_id AS genre_id
  FROM titles t, unnest(t.genres) AS u(g) WHERE t.sfw)
SELECT mood, CAST(rank AS INT) AS rank, mal_id, title, score FROM (
  SELECT m.mood, x.mal_id, x.title, x.score,
         row_number() OVER (PARTITION BY m.mood ORDER BY x.score DESC NULLS LAST, x.mal_id) AS rank
  FROM tagged x JOIN moods m ON m.genre_id = x.genre_id) WHERE rank <= 20"""

_SEARCH = """,
reqs AS (
  SELECT DISTINCT request_id, regexp_replace(query_text, '^[\\s\\v\\pZ]+|[\\s\\v\\pZ]+$', '', 'g') AS q FROM seed_requests
  WHERE kind IN ('search', 'community', 'similar')),
found AS (
  SELECT request_id, CAST(rank AS INT) AS rank, mal_id, title FROM (
    SELECT q.request_id, t.mal_id, t.title,
           row_number() OVER (PARTITION BY q.request_id
                              ORDER BY lower(t.title) = lower(q.q) DESC, t.members DESC NULLS LAST,
                                       t.mal_id) AS rank
    FROM reqs q JOIN titles t ON t.sfw AND contains(lower(t.title), lower(q.q))
    WHERE q.q IS NOT NULL AND q.q <> '') WHERE rank <= 10),
answers AS (
  SELECT * FROM found
  UNION ALL
  SELECT q.request_id, t.rank, t.mal_id, t.title FROM reqs q JOIN top t ON t.rank <= 10
  WHERE q.q IS NULL OR q.q = '')"""

SEARCH_TITLES_SQL = "WITH" + _TITLES + _TOP + _SEARCH + "\nSELECT * FROM answers"

SEARCH_OPTION_LABELS_SQL = "WITH" + _TITLES + _TOP + _SEARCH + """,
labelled AS (
  SELECT f.request_id, f.rank, f.mal_id,
         coalesce(f.title, 'None') || '  (' || coalesce(CAST(nullif(t.year, 0) AS VARCHAR), '?') || ')'
           AS label
  FROM found f JOIN titles t ON t.mal_id = f.mal_id)
SELECT request_id, label, CAST(min(rank) AS INT) AS position, arg_max(mal_id, rank) AS mal_id,
       split_part(label, '  (', 1) AS chosen_title
FROM labelled GROUP BY request_id, label"""

# Profiles and statistics.
_RATED = "rating BETWEEN 1 AND 10"

TYPE_VALUE_COUNTS_SQL = "WITH" + _CLEAN + """
SELECT type, CAST(count(*) AS BIGINT) AS count FROM clean_catalog WHERE type IS NOT NULL GROUP BY type"""

DISTINCT_COUNTS_SQL = "WITH" + _CLEAN + """
SELECT 'users' AS metric, CAST(count(DISTINCT user_id) AS BIGINT) AS value FROM ratings
UNION ALL SELECT 'genre_strings', CAST(count(DISTINCT genre) AS BIGINT) FROM clean_catalog"""

PROFILE_COLUMNS_SQL = """
WITH a AS (SELECT count(*) AS n, count(anime_id) AS c1, count(name) AS c2, count(genre) AS c3,
                  count(type) AS c4, count(episodes) AS c5, count(rating) AS c6, count(members) AS c7
           FROM anime),
r AS (SELECT count(*) AS n, count(user_id) AS c1, count(anime_id) AS c2, count(rating) AS c3,
             count(updated_at) AS c4 FROM ratings),
cols AS (
  SELECT 'anime' AS table_name, col.column_name, col.data_type, a.n AS n_rows, col.nn AS n_non_null
  FROM a, unnest([{'column_name': 'anime_id', 'data_type': 'bigint', 'nn': c1},
                  {'column_name': 'name', 'data_type': 'string', 'nn': c2},
                  {'column_name': 'genre', 'data_type': 'string', 'nn': c3},
                  {'column_name': 'type', 'data_type': 'string', 'nn': c4},
                  {'column_name': 'episodes', 'data_type': 'string', 'nn': c5},
                  {'column_name': 'rating', 'data_type': 'double', 'nn': c6},
                  {'column_name': 'members', 'data_type': 'bigint', 'nn': c7}]) AS u(col)
  UNION ALL
  SELECT 'ratings', col.column_name, col.data_type, r.n, col.nn
  FROM r, unnest([{'column_name': 'user_id', 'data_type': 'bigint', 'nn': c1},
                  {'column_name': 'anime_id', 'data_type': 'bigint', 'nn': c2},
                  {'column_name': 'rating', 'data_type': 'int', 'nn': c3},
                  {'column_name': 'updated_at', 'data_type': 'timestamp', 'nn': c4}]) AS u(col))
SELECT table_name, column_name, data_type, CAST(n_rows AS BIGINT) AS n_rows,
       CAST(n_non_null AS BIGINT) AS n_non_null, CAST(n_rows - n_non_null AS BIGINT) AS n_null
FROM cols"""

COUNT_DUPLICATE_ROWS_SQL = """
SELECT 'anime' AS table_name, CAST((SELECT count(*) FROM anime) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM anime)) AS BIGINT) AS n_distinct,
       CAST((SELECT count(*) FROM anime) - (SELECT count(*) FROM (SELECT DISTINCT * FROM anime)) AS BIGINT) AS n_duplicates
UNION ALL
SELECT 'ratings', (SELECT count(*) FROM ratings), (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)),
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
UNION ALL
SELECT 'seed_requests', (SELECT count(*) FROM seed_requests),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM seed_requests)),
       (SELECT count(*) FROM seed_requests) - (SELECT count(*) FROM (SELECT DISTINCT * FROM seed_requests))"""

RATING_DISTRIBUTION_SQL = """
SELECT rating, CAST(count(*) AS BIGINT) AS n_rows, count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating"""

VALIDATE_RATINGS_SQL = """
SELECT user_id, anime_id, rating, updated_at,
       CASE WHEN rating IS NULL THEN 'null_rating'
            WHEN NOT (rating = -1 OR rating BETWEEN 1 AND 10) THEN 'bad_rating'
            ELSE 'unknown_title' END AS reason
FROM ratings r
WHERE rating IS NULL OR NOT (rating = -1 OR rating BETWEEN 1 AND 10)
   OR NOT EXISTS (SELECT 1 FROM anime a WHERE a.anime_id = r.anime_id)"""

TITLE_RATING_STATS_SQL = "WITH" + _CLEAN + """
SELECT anime_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       CAST(count(*) FILTER (WHERE rating IS NULL) AS BIGINT) AS n_unrated,
       CAST(count(*) FILTER (WHERE """ + _RATED + """) AS BIGINT) AS n_rated,
       avg(rating) FILTER (WHERE """ + _RATED + """) AS mean_rating,
       min(rating) FILTER (WHERE """ + _RATED + """) AS min_rating,
       max(rating) FILTER (WHERE """ + _RATED + """) AS max_rating
FROM clean_ratings GROUP BY anime_id"""

USER_ACTIVITY_STATS_SQL = "WITH" + _CLEAN + """
SELECT user_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT anime_id) AS BIGINT) AS n_titles,
       CAST(count(*) FILTER (WHERE """ + _RATED + """) AS BIGINT) AS n_rated,
       avg(rating) FILTER (WHERE """ + _RATED + """) AS mean_rating,
       min(updated_at) AS first_at, max(updated_at) AS last_at
FROM clean_ratings GROUP BY user_id"""

GENRE_POPULARITY_SQL = "WITH" + _CLEAN + """,
tags AS (
  SELECT DISTINCT anime_id, members, rating, regexp_replace(t, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g') AS genre
  FROM clean_catalog, unnest(string_split(genre, ',')) AS u(t) WHERE regexp_replace(t, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g') <> ''),
user_r AS (
  SELECT anime_id, count(*) AS nr, sum(rating_user) AS sr FROM joined
  WHERE rating_user BETWEEN 1 AND 10 GROUP BY anime_id)
SELECT genre, CAST(count(*) AS BIGINT) AS n_titles, CAST(sum(members) AS BIGINT) AS total_members,
       avg(rating) AS mean_catalog_rating, CAST(coalesce(sum(nr), 0) AS BIGINT) AS n_user_ratings,
       sum(sr) / sum(nr) AS mean_user_rating
FROM tags LEFT JOIN user_r USING (anime_id) GROUP BY genre"""

CATALOG_NAME_COLLISIONS_SQL = "WITH" + _CLEAN + """
SELECT name, CAST(count(DISTINCT anime_id) AS BIGINT) AS n_ids, list_sort(list(DISTINCT anime_id)) AS anime_ids
FROM clean_catalog GROUP BY name HAVING count(DISTINCT anime_id) >= 2"""

EXPORT_CATALOG_SAMPLE_SQL = "WITH" + _CLEAN + """
SELECT * FROM clean_catalog ORDER BY anime_id LIMIT 500"""

RATINGS_OF_UNKNOWN_TITLES_SQL = "WITH" + _CLEAN + "," + _TITLES + """
SELECT r.anime_id, CAST(count(*) AS BIGINT) AS n_rows,
       EXISTS (SELECT 1 FROM anime a WHERE a.anime_id = r.anime_id) AS in_raw_catalog,
       EXISTS (SELECT 1 FROM titles t WHERE t.mal_id = r.anime_id) AS in_titles
FROM clean_ratings r WHERE r.anime_id NOT IN (SELECT anime_id FROM clean_catalog)
GROUP BY r.anime_id"""

RECONCILE_CATALOG_TITLES_SQL = "WITH" + _CLEAN + "," + _TITLES + """
SELECT coalesce(c.anime_id, t.mal_id) AS mal_id,
       CASE WHEN c.anime_id IS NOT NULL AND t.mal_id IS NOT NULL THEN 'both'
            WHEN c.anime_id IS NOT NULL THEN 'catalog_only' ELSE 'api_only' END AS status,
       CASE WHEN c.anime_id IS NOT NULL AND t.mal_id IS NOT NULL THEN
         coalesce(replace(replace(c.name, '&#039;', ''''), '&amp;', '&') = t.title, false) END AS name_match,
       t.score - c.rating AS score_diff
FROM clean_catalog c FULL OUTER JOIN titles t ON t.mal_id = c.anime_id"""

# Similar-titles pool: TF-IDF refitted for every request's own pool.
_POOL = """,
docs AS (
  SELECT mal_id, title,
         CASE WHEN len(names) = 0 THEN 'unknown' ELSE array_to_string(names, ' ') END AS tag_text
  FROM (SELECT mal_id, title,
               list_filter(list_concat(list_transform(genres, lambda g: g.name),
                                       list_transform(themes, lambda t: t.name)),
                           lambda x: x IS NOT NULL) AS names FROM titles)),
sreqs AS (
  SELECT DISTINCT request_id, seed_id, n_recs FROM seed_requests
  WHERE kind = 'similar' AND seed_id IN (SELECT mal_id FROM titles)),
pool AS (
  SELECT q.request_id, t.mal_id, t.rank AS ppos FROM sreqs q, top t
  UNION ALL
  SELECT q.request_id, q.seed_id, 0 FROM sreqs q WHERE q.seed_id NOT IN (SELECT mal_id FROM top)),
ptoks AS (
  SELECT p.request_id, p.mal_id,
         unnest(regexp_extract_all(lower(d.tag_text), '[\\p{L}\\p{N}_]{2,}')) AS token
  FROM pool p JOIN docs d USING (mal_id)),
pcounts AS (
  SELECT request_id, mal_id, token, count(*) AS c FROM ptoks
  WHERE NOT list_contains(""" + _STOP_LIST + """, token) GROUP BY ALL),
pn AS (SELECT request_id, count(*) AS n FROM pool GROUP BY request_id),
pdf AS (SELECT request_id, token, count(DISTINCT mal_id) AS df FROM pcounts GROUP BY ALL),
pw AS (
  SELECT c.request_id, c.mal_id, c.token, c.c * (ln((1 + pn.n) / (1 + pdf.df)) + 1) AS raw
  FROM pcounts c JOIN pdf USING (request_id, token) JOIN pn USING (request_id)),
pwu AS (
  SELECT request_id, mal_id, token,
         raw / sqrt(sum(raw * raw) OVER (PARTITION BY request_id, mal_id)) AS w FROM pw),
psims AS (
  SELECT a.request_id, b.mal_id, sum(a.w * b.w) AS sim
  FROM pwu a JOIN sreqs q ON q.request_id = a.request_id AND a.mal_id = q.seed_id
  JOIN pwu b ON b.request_id = a.request_id AND b.token = a.token GROUP BY ALL),
pcand AS (
  SELECT p.request_id, p.mal_id, p.ppos, coalesce(s.sim, 0.0) AS sim
  FROM pool p JOIN sreqs q USING (request_id)
  LEFT JOIN psims s ON s.request_id = p.request_id AND s.mal_id = p.mal_id
  WHERE p.mal_id <> q.seed_id),
pranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(sim, 6) DESC, ppos) AS rk
  FROM pcand),
similar_answers AS (
  SELECT r.request_id, CAST(r.rk AS INT) AS rank, r.mal_id, d.title, r.sim AS similarity
  FROM pranked r JOIN sreqs q USING (request_id) JOIN docs d USING (mal_id)
  WHERE r.rk <= coalesce(q.n_recs, 10))"""

RECOMMEND_SIMILAR_POOL_SQL = "WITH" + _TITLES + _TOP + _POOL + "\nSELECT * FROM similar_answers"

SIMILAR_POOL_SUMMARY_SQL = "WITH" + _TITLES + _TOP + _POOL + """
SELECT request_id, CAST(count(*) AS BIGINT) AS results_found, avg(similarity) AS avg_similarity,
       CAST(CAST(round_even(avg(similarity) * 100, 0) AS BIGINT) AS VARCHAR) || '%' AS avg_text,
       arg_min(similarity, rank) AS top_similarity,
       CAST(CAST(round_even(arg_min(similarity, rank) * 100, 0) AS BIGINT) AS VARCHAR) || '%' AS top_text,
       arg_min(title, rank) AS top_title
FROM similar_answers GROUP BY request_id"""

# Community picks: current list per title, shown picks and dangling edges.
_PICKS = """,
pgood AS (
  SELECT payload_id, mal_id, fetched_at, body FROM pick_payloads
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.data') = 'ARRAY'),
pcur AS (
  SELECT * FROM pgood
  QUALIFY row_number() OVER (PARTITION BY mal_id ORDER BY fetched_at DESC, payload_id DESC) = 1),
pelems AS (
  SELECT mal_id AS src_id, CAST(u.i - 1 AS INT) AS pos,
         json_type(u.e, '$.entry.mal_id') AS dt, CAST(json_extract(u.e, '$.entry.mal_id') AS DOUBLE) AS dv,
         json_type(u.e, '$.votes') AS vt, CAST(json_extract(u.e, '$.votes') AS DOUBLE) AS vv
  FROM pcur, unnest(json_extract(body, '$.data[*]')) WITH ORDINALITY AS u(e, i)),
pedges AS (
  SELECT src_id, pos,
         CASE WHEN dt IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND dv = floor(dv) THEN CAST(dv AS BIGINT) END AS dst_id,
         CASE WHEN vt IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND vv = floor(vv) THEN CAST(vv AS BIGINT) END AS votes
  FROM pelems),
shown AS (
  SELECT e.src_id, e.pos, e.dst_id, t.title, t.score
  FROM pedges e JOIN titles t ON t.mal_id = e.dst_id WHERE e.pos < 12 AND e.dst_id <> 0),
creqs AS (
  SELECT DISTINCT request_id, seed_id, n_recs FROM seed_requests
  WHERE kind = 'community' AND seed_id IS NOT NULL),
community AS (
  SELECT q.request_id, CAST(row_number() OVER (PARTITION BY q.request_id ORDER BY s.pos) AS INT) AS rank,
         s.pos, s.dst_id AS mal_id, s.title, s.score
  FROM creqs q JOIN shown s ON s.src_id = q.seed_id
  WHERE s.pos < least(12, coalesce(q.n_recs, 10)))"""

PARSE_PICK_PAYLOADS_SQL = "WITH" + _TITLES + _PICKS + "\nSELECT * FROM pedges"

RECOMMEND_COMMUNITY_SQL = "WITH" + _TITLES + _PICKS + "\nSELECT * FROM community"

DANGLING_PICK_EDGES_SQL = "WITH" + _TITLES + _PICKS + """
SELECT src_id, pos, dst_id,
       CASE WHEN dst_id IS NULL THEN 'null_id' WHEN dst_id = 0 THEN 'zero_id' ELSE 'unknown_title' END AS reason
FROM pedges e
WHERE pos < 12 AND (dst_id IS NULL OR dst_id = 0 OR dst_id NOT IN (SELECT mal_id FROM titles))"""

SEED_STATUS_SQL = "WITH" + _MATRIX + _NAME_NEIGHBOURS + _CONTENT_BODY + _RESOLVE + "," + _TITLES + _TOP \
    + _POOL + _PICKS + """,
collab AS (
  SELECT q.request_id FROM (SELECT DISTINCT request_id, seed_name FROM seed_requests
                            WHERE kind = 'collaborative') q
  JOIN ranked r ON r.seed = q.seed_name WHERE r.rk <= 10),
cont AS (
  SELECT q.request_id FROM (SELECT DISTINCT request_id, seed_name FROM seed_requests
                            WHERE kind = 'content') q
  JOIN resolved s ON s.seed_name = q.seed_name JOIN id_ranked r ON r.seed = s.anime_id
  WHERE r.rk <= 10),
answers AS (
  SELECT request_id, count(*) AS n FROM (
    SELECT request_id FROM collab UNION ALL SELECT request_id FROM cont
    UNION ALL SELECT request_id FROM similar_answers UNION ALL SELECT request_id FROM community)
  GROUP BY request_id),
seeded AS (
  SELECT DISTINCT request_id, kind, seed_id, seed_name FROM seed_requests
  WHERE kind IN ('collaborative', 'content', 'similar', 'community')),
flagged AS (
  SELECT q.request_id, q.kind,
         CASE WHEN q.kind = 'collaborative' THEN q.seed_name IN (SELECT name FROM universe)
              WHEN q.kind = 'content' THEN q.seed_name IN (SELECT name FROM clean_catalog)
              ELSE q.seed_id IN (SELECT mal_id FROM titles) END AS known
  FROM seeded q)
SELECT f.request_id, f.kind,
       CASE WHEN NOT coalesce(f.known, false) THEN 'not_found'
            WHEN coalesce(a.n, 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
       CAST(CASE WHEN coalesce(f.known, false) THEN coalesce(a.n, 0) ELSE 0 END AS BIGINT) AS n_results
FROM flagged f LEFT JOIN answers a USING (request_id)"""

# Streamed ratings: the final state after the whole export has streamed.
STREAM_UPSERT_RATINGS_SQL = """
SELECT user_id, anime_id, rating, updated_at FROM ratings
QUALIFY row_number() OVER (PARTITION BY user_id, anime_id
                           ORDER BY updated_at DESC, rating DESC NULLS LAST) = 1"""

TITLE_DAILY_RATINGS_SQL = """
SELECT anime_id, CAST(timezone('UTC', updated_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE rating BETWEEN 1 AND 10) AS BIGINT) AS n_rated,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 10) AS mean_rating
FROM (SELECT DISTINCT user_id, anime_id, rating, updated_at FROM ratings)
GROUP BY 1, 2"""

# The collaborative model keyed by title id.
ITEM_SIMILARITY_BY_ID_SQL = "WITH" + _CLEAN + """,
means AS (
  SELECT user_id, anime_id, avg(rating_user) AS mean_rating FROM joined
  WHERE rating_user IS NOT NULL AND user_id <= 10000 GROUP BY user_id, anime_id),
stats AS (
  SELECT user_id, anime_id, mean_rating, avg(mean_rating) OVER w AS mu,
         max(mean_rating) OVER w - min(mean_rating) OVER w AS spread
  FROM means WINDOW w AS (PARTITION BY user_id)),
cells AS (
  SELECT user_id, anime_id, z FROM (
    SELECT user_id, anime_id,
           CASE WHEN spread = 0 THEN 0.0 ELSE (mean_rating - mu) / spread END AS z FROM stats)
  WHERE z <> 0),
norms AS (SELECT anime_id, sqrt(sum(z * z)) AS norm FROM cells GROUP BY anime_id),
dots AS (
  SELECT a.anime_id AS src, b.anime_id AS dst, sum(a.z * b.z) AS dot
  FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.anime_id <> b.anime_id GROUP BY 1, 2)
SELECT src AS src_id, dst AS dst_id, dot / (ns.norm * nd.norm) AS similarity
FROM dots JOIN norms ns ON ns.anime_id = src JOIN norms nd ON nd.anime_id = dst"""

ITEM_NEIGHBOURS_COLLABORATIVE_BY_ID_SQL = """
WITH sims AS (""" + ITEM_SIMILARITY_BY_ID_SQL.replace("user_id <= 10000", "TRUE") + """),
universe AS (""" + "WITH" + _CLEAN + """
  SELECT DISTINCT anime_id FROM joined WHERE rating_user IS NOT NULL AND user_id <= 10000),
candidates AS (
  SELECT s.anime_id AS seed, u.anime_id AS neighbour, coalesce(x.similarity, 0.0) AS similarity
  FROM universe s JOIN universe u ON u.anime_id <> s.anime_id
  LEFT JOIN sims x ON x.src_id = s.anime_id AND x.dst_id = u.anime_id),
ranked AS (
  SELECT seed, neighbour, similarity,
         row_number() OVER (PARTITION BY seed ORDER BY round(similarity, 6) DESC, neighbour) AS rk
  FROM candidates)
SELECT seed AS anime_id, CAST(rk AS INT) AS rank, neighbour AS neighbour_id, similarity
FROM ranked WHERE rk <= 10""".replace("user_id <= 10000", "TRUE")  # over all users

USER_GENRE_AFFINITY_SQL = "WITH" + _CLEAN + """,
rated AS (SELECT user_id, anime_id, genre, rating_user FROM joined WHERE rating_user BETWEEN 1 AND 10),
tags AS (
  SELECT DISTINCT anime_id, regexp_replace(t, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g') AS tag
  FROM clean_catalog, unnest(string_split(genre, ',')) AS u(t) WHERE regexp_replace(t, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g') <> ''),
user_mean AS (SELECT user_id, avg(rating_user) AS mu FROM rated GROUP BY user_id)
SELECT r.user_id, g.tag AS genre, CAST(count(*) AS BIGINT) AS n_rated, avg(r.rating_user) AS mean_rating,
       avg(r.rating_user) - max(m.mu) AS lift
FROM rated r JOIN tags g USING (anime_id) JOIN user_mean m USING (user_id)
GROUP BY r.user_id, g.tag"""

# Answers from the saved model: as the collaborative requests, but over all users.
SAVED_MODEL_ANSWERS_SQL = "WITH" + (_MATRIX + _NAME_NEIGHBOURS).replace("user_id <= 10000", "TRUE") + """,
first_titles AS (
  SELECT name, min(anime_id) AS anime_id, arg_min(type, anime_id) AS type,
         arg_min(genre, anime_id) AS genre
  FROM clean_catalog GROUP BY name),
reqs AS (SELECT DISTINCT request_id, seed_name FROM seed_requests WHERE kind = 'collaborative')
SELECT q.request_id, CAST(r.rk AS INT) AS rank, r.neighbour AS name, r.similarity,
       t.anime_id, t.type, t.genre
FROM reqs q JOIN ranked r ON r.seed = q.seed_name JOIN first_titles t ON t.name = r.neighbour
WHERE r.rk <= 10"""

WATCHED_TOGETHER_SQL = "WITH" + _CLEAN + """,
watched AS (SELECT DISTINCT user_id, anime_id FROM joined),
sizes AS (SELECT anime_id, count(*) AS n FROM watched GROUP BY anime_id),
common AS (
  SELECT a.anime_id AS a, b.anime_id AS b, count(*) AS n_common
  FROM watched a JOIN watched b ON a.user_id = b.user_id AND a.anime_id <> b.anime_id GROUP BY 1, 2),
scored AS (
  SELECT a, b, n_common, n_common / (x.n + y.n - n_common) AS overlap
  FROM common JOIN sizes x ON x.anime_id = a JOIN sizes y ON y.anime_id = b),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY a ORDER BY overlap DESC, n_common DESC, b) AS rk FROM scored)
SELECT a AS anime_id, CAST(rk AS INT) AS rank, b AS neighbour_id, CAST(n_common AS BIGINT) AS n_common, overlap
FROM placed WHERE rk <= 10"""

# Each user's last title and the one before it; the models see everything but the last.
EVALUATE_RECOMMENDERS_SQL = "WITH" + _CLEAN + """,
firsts AS (SELECT user_id, anime_id, min(updated_at) AS first_at FROM joined GROUP BY 1, 2),
backwards AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_at DESC, anime_id DESC) AS back FROM firsts),
tests AS (
  SELECT t.user_id, s.anime_id AS seed, t.anime_id AS target
  FROM backwards t JOIN backwards s ON s.user_id = t.user_id AND t.back = 1 AND s.back = 2),
training AS (
  SELECT j.* FROM joined j LEFT JOIN tests t ON t.user_id = j.user_id AND t.target = j.anime_id
  WHERE t.user_id IS NULL),
means AS (
  SELECT user_id, anime_id, avg(rating_user) AS mean_rating FROM training
  WHERE rating_user IS NOT NULL GROUP BY user_id, anime_id),
stats AS (
  SELECT *, avg(mean_rating) OVER w AS mu, max(mean_rating) OVER w - min(mean_rating) OVER w AS spread
  FROM means WINDOW w AS (PARTITION BY user_id)),
cells AS (SELECT user_id, anime_id, (mean_rating - mu) / spread AS z FROM stats WHERE spread > 0 AND mean_rating <> mu),
norms AS (SELECT anime_id, sqrt(sum(z * z)) AS norm FROM cells GROUP BY anime_id),
sims AS (
  SELECT a.anime_id AS src, b.anime_id AS dst, sum(a.z * b.z) / (max(x.norm) * max(y.norm)) AS similarity
  FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.anime_id <> b.anime_id
  JOIN norms x ON x.anime_id = a.anime_id JOIN norms y ON y.anime_id = b.anime_id GROUP BY 1, 2),
universe AS (SELECT DISTINCT anime_id FROM means),
collaborative AS (
  SELECT s.anime_id AS seed, u.anime_id AS found,
         row_number() OVER (PARTITION BY s.anime_id
                            ORDER BY round(coalesce(x.similarity, 0), 6) DESC, u.anime_id) AS rk
  FROM universe s JOIN universe u ON u.anime_id <> s.anime_id
  LEFT JOIN sims x ON x.src = s.anime_id AND x.dst = u.anime_id),
content AS (SELECT anime_id AS seed, neighbour_id AS found, rank AS rk FROM (""" + ITEM_NEIGHBOURS_CONTENT_SQL + """)),
crowd AS (SELECT anime_id, count(DISTINCT user_id) AS n FROM training GROUP BY anime_id),
popular AS (
  SELECT s.seed, c.anime_id AS found, row_number() OVER (PARTITION BY s.seed ORDER BY c.n DESC, c.anime_id) AS rk
  FROM (SELECT DISTINCT seed FROM tests) s JOIN crowd c ON c.anime_id <> s.seed),
hits AS (
  SELECT 'collaborative' AS recommender, t.user_id FROM tests t JOIN collaborative r
    ON r.seed = t.seed AND r.found = t.target AND r.rk <= 10
  UNION ALL SELECT 'content', t.user_id FROM tests t JOIN content r ON r.seed = t.seed AND r.found = t.target
  UNION ALL SELECT 'popular', t.user_id FROM tests t JOIN popular r
    ON r.seed = t.seed AND r.found = t.target AND r.rk <= 10)
SELECT recommender, CAST((SELECT count(*) FROM tests) AS BIGINT) AS n_users, CAST(count(h.user_id) AS BIGINT) AS n_hits,
       count(h.user_id) / nullif((SELECT count(*) FROM tests), 0) AS hit_rate
FROM (VALUES ('collaborative'), ('content'), ('popular')) AS names(recommender)
LEFT JOIN hits h USING (recommender) GROUP BY recommender"""

_RECORDS = _TITLES + """,
records AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mal_id
                                              ORDER BY fetched_at DESC, payload_id DESC, pos) AS rn
                 FROM good_versions) WHERE rn = 1)"""

COMPLETE_CATALOG_SQL = "WITH" + _RECORDS + """,
api AS (
  SELECT mal_id, title AS name, type,
         nullif(array_to_string(list_filter(list_transform(genres, lambda g: g.name), lambda n: n IS NOT NULL), ', '), '') AS genre,
         CAST(nullif(episodes, 0) AS VARCHAR) AS episodes, nullif(score, 0) AS rating, members
  FROM records)
SELECT coalesce(c.anime_id, a.mal_id) AS anime_id, coalesce(c.name, a.name) AS name, coalesce(c.genre, a.genre) AS genre,
       coalesce(c.type, a.type) AS type, coalesce(c.episodes, a.episodes) AS episodes,
       coalesce(c.rating, a.rating) AS rating, coalesce(c.members, a.members) AS members,
       CASE WHEN c.anime_id IS NULL THEN 'api'
            WHEN (c.name IS NULL AND a.name IS NOT NULL) OR (c.genre IS NULL AND a.genre IS NOT NULL)
              OR (c.type IS NULL AND a.type IS NOT NULL) OR (c.episodes IS NULL AND a.episodes IS NOT NULL)
              OR (c.rating IS NULL AND a.rating IS NOT NULL) OR (c.members IS NULL AND a.members IS NOT NULL)
            THEN 'filled' ELSE 'catalog' END AS origin
FROM (SELECT DISTINCT anime_id, name, genre, type, episodes, rating, members FROM anime) c
FULL JOIN api a ON a.mal_id = c.anime_id"""

ITEM_NEIGHBOURS_SUMMARY_SQL = "WITH" + _RECORDS + """,
docs AS (
  SELECT r.mal_id, coalesce(r.synopsis, '') || ' ' || t.tag_text AS text
  FROM records r JOIN (""" + TITLE_TAG_TEXT_SQL + """) t ON t.mal_id = r.mal_id),
counts AS (
  SELECT mal_id, token, count(*) AS n FROM (
    SELECT mal_id, unnest(regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]{2,}')) AS token FROM docs) GROUP BY 1, 2),
idf AS (SELECT token, ln((1 + (SELECT count(*) FROM docs)) / (1 + count(*))) + 1 AS idf FROM counts GROUP BY token),
raw AS (SELECT mal_id, token, n * idf AS w FROM counts JOIN idf USING (token)),
weights AS (SELECT mal_id, token, w / sqrt(sum(w * w) OVER (PARTITION BY mal_id)) AS w FROM raw),
dots AS (SELECT a.mal_id AS a, b.mal_id AS b, sum(a.w * b.w) AS s FROM weights a JOIN weights b USING (token) GROUP BY 1, 2),
placed AS (
  SELECT x.mal_id, y.mal_id AS neighbour_id, coalesce(d.s, 0) AS similarity,
         row_number() OVER (PARTITION BY x.mal_id ORDER BY round(coalesce(d.s, 0), 6) DESC, y.mal_id) AS rk
  FROM docs x JOIN docs y ON x.mal_id <> y.mal_id LEFT JOIN dots d ON d.a = x.mal_id AND d.b = y.mal_id)
SELECT mal_id, CAST(rk AS INT) AS rank, neighbour_id, similarity FROM placed WHERE rk <= 10"""
