"""Reference SQL (DuckDB dialect) for the exact feed jobs. Times are compared in UTC."""

from tweetlens.plans.corpus_sql import cleaning_ctes

_TRACK = """CASE WHEN track IS NULL THEN NULL
            WHEN starts_with(lower(trim(track)), '@') THEN lower(trim(track))
            ELSE '@' || lower(trim(track)) END"""

DROP_EMPTY_SQL = """
SELECT received_at, created_at, track, value FROM tweet_stream
WHERE value IS NOT NULL AND value <> ''"""

STAMP_TIME_SQL = """
SELECT received_at, strftime(timezone('UTC', received_at), '%m-%d--%H_%M_%S') AS stamp
FROM tweet_stream"""

CLEAN_STREAM_LINES_SQL = "WITH base AS (SELECT value, value AS text FROM tweet_stream WHERE value <> '')," + \
    cleaning_ctes("base", "value") + """
SELECT value, filtered, alias, repetition, exclamation FROM cleaned"""

WRITE_CSV_STREAM_SQL = """
SELECT received_at, nullif(track, '') AS track, nullif(value, '') AS value
FROM tweet_stream WHERE value <> ''"""

COMPACT_CSV_SQL = WRITE_CSV_STREAM_SQL

STREAM_VOLUME_BY_TRACK_SQL = f"""
SELECT {_TRACK} AS track, timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour,
       count(*) AS lines, count(DISTINCT value) AS distinct_lines
FROM tweet_stream GROUP BY 1, 2"""

STREAM_DISTINCT_LINES_SQL = """
SELECT value, count(*) AS copies, min(received_at) AS first_received, max(received_at) AS last_received
FROM tweet_stream WHERE value <> '' GROUP BY value"""

APPROX_TOP_TOKENS_SQL = "WITH base AS (SELECT 1 AS one, value AS text FROM tweet_stream WHERE value <> '')," + \
    cleaning_ctes("base", "one") + """,
tokens AS (SELECT unnest(filtered) AS token FROM cleaned),
counts AS (SELECT token, count(*) AS approx_count FROM tokens GROUP BY token)
SELECT token, approx_count FROM counts
WHERE approx_count >= (SELECT sum(approx_count) FROM counts) * 0.005"""
