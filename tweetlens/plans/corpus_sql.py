"""Reference SQL (DuckDB dialect) for the cleaning and profiling jobs.

Each constant computes, from the raw tables registered as views under their own
names, exactly what the job of the same name returns. The tests run them with
DuckDB and compare. DuckDB's regular expressions have no back-references, so the
letter-run step is spelled out as one replacement per letter.
"""

from tweetlens.functions.text import ENGLISH_STOP_WORDS

_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def _collapse_runs(expr: str) -> str:
    for ch in _LETTERS:
        expr = f"regexp_replace({expr}, '{ch}{{3,}}', '{ch}', 'g')"
    return expr


_RUN_PATTERN = "|".join(ch * 3 for ch in _LETTERS)
_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def tokens_sql(expr: str) -> str:
    """SQL for the lower-cased ASCII word tokens of ``expr``."""
    return f"regexp_extract_all(lower({expr}), '[0-9A-Za-z_]+')"


def filtered_sql(expr: str) -> str:
    """SQL for the tokens of ``expr`` without stop words."""
    return f"list_filter({tokens_sql(expr)}, lambda w: NOT list_contains({_STOP_LIST}, w))"


def cleaning_ctes(source: str, columns: str) -> str:
    """CTEs s1..s4 cleaning ``text`` of ``source``; the last one, ``cleaned``, has
    the given columns plus filtered, alias, repetition and exclamation."""
    return f"""
s1 AS (SELECT {columns}, regexp_replace(text, '&(lt)?(gt)?(amp)?(quot)?;', '', 'g') AS t1 FROM {source}),
s2 AS (SELECT *, regexp_replace(t1, 'https?:[/.,!?a-zA-Z0-9]*', '', 'g') AS t2 FROM s1),
s3 AS (SELECT *, CAST(contains(t2, '@') AS INTEGER) AS alias,
              regexp_replace(t2, '@[a-zA-Z0-9_-]*', '', 'g') AS t3 FROM s2),
s4 AS (SELECT *, CAST(regexp_matches(t3, '{_RUN_PATTERN}') AS INTEGER) AS repetition,
              {_collapse_runs('t3')} AS t4 FROM s3),
cleaned AS (SELECT {columns}, {filtered_sql('t4')} AS filtered, alias, repetition,
                   CAST(contains(t4, '!') AS INTEGER) AS exclamation FROM s4)"""


_VALID = """
base AS (SELECT item_id AS id, TRY_CAST(sentiment AS INTEGER) AS label, text
         FROM labeled_tweets
         WHERE regexp_full_match(sentiment, '-?[0-9]+') AND TRY_CAST(sentiment AS INTEGER) IS NOT NULL)"""

_CLEANED = "WITH " + _VALID + "," + cleaning_ctes("base", "id, label")
_TRAINABLE = _CLEANED + """,
trainable AS (SELECT * FROM cleaned WHERE label IN (0, 1) AND filtered IS NOT NULL)"""

CLEAN_LABELED_SQL = _CLEANED + """
SELECT id, label, filtered, alias, repetition, exclamation FROM cleaned"""

CLEAN_UNLABELED_SQL = "WITH base AS (SELECT item_id AS id, text FROM unlabeled_tweets)," + \
    cleaning_ctes("base", "id") + """
SELECT id, filtered, alias, repetition, exclamation FROM cleaned"""

STRIP_ENTITIES_SQL = """
SELECT item_id, regexp_replace(text, '&(lt)?(gt)?(amp)?(quot)?;', '', 'g') AS text
FROM labeled_tweets"""

STRIP_URLS_SQL = """
SELECT item_id, regexp_replace(text, 'https?:[/.,!?a-zA-Z0-9]*', '', 'g') AS text
FROM labeled_tweets"""

STRIP_MENTIONS_SQL = """
SELECT item_id, regexp_replace(text, '@[a-zA-Z0-9_-]*', '', 'g') AS text,
       CAST(contains(text, '@') AS INTEGER) AS alias
FROM labeled_tweets"""

COLLAPSE_REPEATS_SQL = f"""
SELECT item_id, {_collapse_runs('text')} AS text,
       CAST(regexp_matches(text, '{_RUN_PATTERN}') AS INTEGER) AS repetition
FROM labeled_tweets"""

FLAG_EXCLAMATION_SQL = """
SELECT item_id, CAST(contains(text, '!') AS INTEGER) AS exclamation FROM labeled_tweets"""

TOKENIZE_SQL = f"SELECT item_id, {tokens_sql('text')} AS words FROM labeled_tweets"

REMOVE_STOP_WORDS_SQL = f"SELECT item_id, {filtered_sql('text')} AS filtered FROM labeled_tweets"

LABEL_DISTRIBUTION_SQL = """
SELECT sentiment, count(*) AS rows, count(DISTINCT item_id) AS distinct_items,
       coalesce(sentiment IN ('0', '1'), false) AS valid
FROM labeled_tweets GROUP BY sentiment"""

QUARANTINE_BAD_LABELED_ROWS_SQL = """
SELECT item_id, sentiment, text,
       CASE WHEN sentiment IS NULL OR NOT regexp_full_match(sentiment, '-?[0-9]+') THEN 'not_integer'
            ELSE 'not_binary' END AS reason
FROM labeled_tweets
WHERE sentiment IS NULL OR NOT regexp_full_match(sentiment, '-?[0-9]+')
   OR NOT (regexp_full_match(sentiment, '-?0+') OR regexp_full_match(sentiment, '0*1'))"""

DUPLICATE_ITEM_REPORT_SQL = """
SELECT item_id, count(*) AS copies,
       count(DISTINCT struct_pack(s := sentiment, t := text)) AS distinct_rows,
       count(DISTINCT struct_pack(s := sentiment, t := text)) > 1 AS conflicting
FROM labeled_tweets GROUP BY item_id HAVING count(*) >= 2"""

VOCABULARY_COUNTS_SQL = _TRAINABLE + """
SELECT token AS word, count(*) AS count
FROM (SELECT unnest(filtered) AS token FROM trainable)
GROUP BY token HAVING count(*) >= 10"""

FLAG_RATES_BY_LABEL_SQL = _TRAINABLE + """
SELECT label, count(*) AS rows, avg(alias) AS alias_rate, avg(repetition) AS repetition_rate,
       avg(exclamation) AS exclamation_rate
FROM trainable GROUP BY label"""

CONFLICTING_LABELS_SQL = _TRAINABLE + """
SELECT array_to_string(filtered, ' ') AS tokens,
       count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives
FROM trainable WHERE len(filtered) > 0
GROUP BY filtered
HAVING count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0"""

TOKEN_COUNT_STATS_SQL = _TRAINABLE + """
SELECT label, count(*) AS rows, count(*) FILTER (WHERE len(filtered) = 0) AS empty_rows,
       avg(len(filtered)) AS mean_tokens, CAST(max(len(filtered)) AS INTEGER) AS max_tokens
FROM trainable GROUP BY label"""

TOP_TOKENS_BY_LABEL_SQL = _TRAINABLE + """,
counts AS (SELECT label, token, count(*) AS count
           FROM (SELECT label, unnest(filtered) AS token FROM trainable) GROUP BY label, token),
ranked AS (SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY count DESC, token) AS INTEGER) AS rank,
                  token, count FROM counts)
SELECT label, rank, token, count FROM ranked WHERE rank <= 20"""

ZERO_VECTOR_ROWS_SQL = _TRAINABLE + """,
vocab AS (SELECT token FROM (SELECT unnest(filtered) AS token FROM trainable)
          GROUP BY token HAVING count(*) >= 10)
SELECT id, label, CAST(len(filtered) AS INTEGER) AS n_tokens FROM trainable b
WHERE NOT EXISTS (SELECT 1 FROM (SELECT unnest(b.filtered) AS token) t JOIN vocab v USING (token))"""

TRAIN_TEST_SPLIT_SQL = _TRAINABLE + """
SELECT id, CASE WHEN (('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 10000) < 3000
                THEN 'test' ELSE 'train' END AS side
FROM (SELECT DISTINCT id FROM trainable)"""
