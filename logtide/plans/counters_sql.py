"""DuckDB SQL stating what the counter, cell and report queries return.

Views are named after the tables (``counter_increments``, ``cell_puts``,
``counter_lookups``, ``course_catalog``, ``access_log``).
"""

from logtide.plans import access_sql

# Latest written copy of each (table, writer, batch, key) increment.
COUNTED_INCREMENTS = (
    "SELECT counter_table, writer_id, batch_id, row_key, "
    "arg_max(amount, written_ts) AS amount, max(written_ts) AS written_ts "
    "FROM counter_increments GROUP BY ALL"
)

INCREMENT_COUNTERS = (
    "SELECT counter_table, row_key, sum(amount)::BIGINT AS click_count "
    "FROM (" + COUNTED_INCREMENTS + ") GROUP BY counter_table, row_key"
)

SCAN_COUNTERS = (
    "SELECT row_key, click_count FROM (" + INCREMENT_COUNTERS + ") "
    "WHERE counter_table = 'course_clickcount' AND starts_with(row_key, '20240311')"
)

LOOKUP_COUNTERS = (
    "SELECT l.lookup_id, l.counter_table, l.row_key, coalesce(t.click_count, 0)::BIGINT AS click_count "
    "FROM counter_lookups l LEFT JOIN (" + INCREMENT_COUNTERS + ") t "
    "ON l.counter_table = t.counter_table AND l.row_key = t.row_key"
)

_COURSE_ID = (
    "CASE WHEN regexp_full_match(split_part(row_key, '_', -1), '[+-]?[0-9]+') "
    "THEN TRY_CAST(split_part(row_key, '_', -1) AS INTEGER) END"
)

_HOST = (
    "CASE WHEN strpos(row_key, '_') = 0 THEN '' "
    "ELSE substr(row_key, strpos(row_key, '_') + 1, "
    "greatest(length(row_key) - strpos(reverse(row_key), '_') + 1 - strpos(row_key, '_') - 1, 0)) END"
)

SPLIT_ROW_KEY = (
    "SELECT counter_table, row_key, split_part(row_key, '_', 1) AS day, "
    "CASE WHEN counter_table = 'course_search_clickcount' THEN " + _HOST + " END AS host, "
    + _COURSE_ID + " AS course_id "
    "FROM (SELECT DISTINCT counter_table, row_key FROM counter_increments)"
)

_DAILY_REFERRER = access_sql.DAILY_REFERRER_CLICKS

WITH_ROW_KEY = (
    "SELECT 'course_clickcount' AS counter_table, day || '_' || CAST(course_id AS VARCHAR) AS row_key, "
    "day, NULL::VARCHAR AS host, course_id, click_count FROM (" + access_sql.DAILY_COURSE_CLICKS + ") "
    "UNION ALL "
    "SELECT 'course_search_clickcount', day || '_' || host || '_' || CAST(course_id AS VARCHAR), "
    "day, host, course_id, click_count FROM (" + _DAILY_REFERRER + ")"
)

CLICKSTREAM_BACKFILL = (
    "SELECT counter_table, row_key, day, course_id, host, click_count FROM (" + WITH_ROW_KEY + ")"
)

COMPACT_COUNTER_INCREMENTS = (
    "SELECT counter_table, row_key, sum(amount)::BIGINT AS click_count, count(*) AS batches, "
    "max(written_ts) AS last_written_ts FROM (" + COUNTED_INCREMENTS + ") GROUP BY counter_table, row_key"
)

REPLAYED_COUNTER_BATCHES = (
    "SELECT writer_id, batch_id, sum(copies)::BIGINT AS rows, count(*) AS counted_rows, "
    "min(first_ts) AS first_written_ts, max(last_ts) AS last_written_ts FROM ("
    "  SELECT writer_id, batch_id, counter_table, row_key, count(*) AS copies, "
    "  min(written_ts) AS first_ts, max(written_ts) AS last_ts FROM counter_increments GROUP BY ALL"
    ") GROUP BY writer_id, batch_id HAVING sum(copies) > count(*)"
)

MONTHLY_COURSE_CLICKS = (
    "SELECT course_id, sum(click_count)::BIGINT AS click_count, count(DISTINCT split_part(row_key, '_', 1)) AS days "
    "FROM (SELECT row_key, click_count, " + _COURSE_ID + " AS course_id FROM (" + INCREMENT_COUNTERS + ") "
    "      WHERE counter_table = 'course_clickcount' AND starts_with(row_key, '202403')) "
    "WHERE course_id IS NOT NULL GROUP BY course_id"
)

RECONCILE_COUNTERS = (
    "SELECT counter_table, row_key, stored_count, recomputed_count, "
    "stored_count - recomputed_count AS difference FROM ("
    "  SELECT coalesce(s.counter_table, r.counter_table) AS counter_table, "
    "         coalesce(s.row_key, r.row_key) AS row_key, "
    "         coalesce(s.click_count, 0)::BIGINT AS stored_count, "
    "         coalesce(r.click_count, 0)::BIGINT AS recomputed_count "
    "  FROM (" + INCREMENT_COUNTERS + ") s FULL OUTER JOIN (" + WITH_ROW_KEY + ") r "
    "  ON s.counter_table = r.counter_table AND s.row_key = r.row_key"
    ") WHERE stored_count <> recomputed_count"
)

UPSERT_CELLS = (
    "SELECT row_key, family, qualifier, arg_max(value, (version, put_id)) AS value, "
    "max(version) AS version, arg_max(put_id, (version, put_id)) AS put_id "
    "FROM cell_puts GROUP BY row_key, family, qualifier"
)

COURSE_CLICK_REPORT = (
    "SELECT t.course_id, c.course_name AS name, t.click_count AS value FROM ("
    "  SELECT " + _COURSE_ID + " AS course_id, click_count FROM (" + INCREMENT_COUNTERS + ") "
    "  WHERE counter_table = 'course_clickcount' AND starts_with(row_key, '20240311_')"
    ") t LEFT JOIN course_catalog c USING (course_id) WHERE t.course_id IS NOT NULL"
)

REFERRER_CLICK_REPORT = (
    "SELECT t.row_key, t.host, t.course_id, c.course_name AS name, t.click_count AS value FROM ("
    "  SELECT row_key, " + _HOST + " AS host, " + _COURSE_ID + " AS course_id, click_count "
    "  FROM (" + INCREMENT_COUNTERS + ") "
    "  WHERE counter_table = 'course_search_clickcount' AND starts_with(row_key, '20240311_')"
    ") t LEFT JOIN course_catalog c USING (course_id) WHERE t.course_id IS NOT NULL"
)

COUNTER_DRIFT_BY_DAY = (
    "SELECT counter_table, split_part(row_key, '_', 1) AS day, count(*) AS keys, "
    "sum(difference)::BIGINT AS net_difference, sum(abs(difference))::BIGINT AS abs_difference "
    "FROM (" + RECONCILE_COUNTERS + ") GROUP BY ALL"
)

# Totals of the increments written before the middle of the time, and of all.
COMPACTED_COUNTER_TOTALS = """
WITH cut AS (SELECT (min(epoch_us(written_ts)) + max(epoch_us(written_ts))) // 2000000 * 1000000 AS t FROM counter_increments),
rows AS (SELECT *, epoch_us(written_ts) < t AS early FROM counter_increments, cut),
old AS (
  SELECT counter_table, row_key, sum(amount) AS n FROM (
    SELECT counter_table, row_key, arg_max(amount, written_ts) AS amount
    FROM rows WHERE early GROUP BY counter_table, writer_id, batch_id, row_key)
  GROUP BY ALL
), now AS (
  SELECT counter_table, row_key, sum(amount) AS n FROM (
    SELECT counter_table, row_key, arg_max(amount, written_ts) AS amount
    FROM rows GROUP BY counter_table, writer_id, batch_id, row_key)
  GROUP BY ALL
)
SELECT now.counter_table, now.row_key, coalesce(old.n, 0)::BIGINT AS compacted_count, now.n::BIGINT AS click_count
FROM now LEFT JOIN old USING (counter_table, row_key)
"""

# Valid and invalid click counts among the winning cells.
IMPORT_COUNTER_CELLS = (
    "WITH cells AS (SELECT row_key, value, " + _COURSE_ID + " AS c, " + _HOST + " AS h, split_part(row_key, '_', 1) AS d, "
    "len(row_key) - len(replace(row_key, '_', '')) AS marks FROM (" + UPSERT_CELLS + ") "
    "WHERE family = 'info' AND qualifier = 'click_count'), "
    """
judged AS (
  SELECT *, CASE WHEN marks = 0 OR NOT regexp_full_match(d, '[0-9]{8}') OR c IS NULL THEN 'bad_key'
                 WHEN regexp_full_match(value, '[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 'imported'
                 ELSE 'bad_value' END AS outcome
  FROM cells
)
SELECT row_key, value, outcome,
       CASE WHEN outcome = 'imported' THEN CASE WHEN marks > 1 THEN 'course_search_clickcount' ELSE 'course_clickcount' END END AS counter_table,
       CASE WHEN outcome = 'imported' THEN d END AS day,
       CASE WHEN outcome = 'imported' AND marks > 1 THEN h END AS host,
       CASE WHEN outcome = 'imported' THEN c END AS course_id,
       CASE WHEN outcome = 'imported' THEN TRY_CAST(value AS BIGINT) END AS click_count
FROM judged
"""
)

# Reports of days with a total that changed since the compaction.
REFRESH_DAILY_REPORTS = (
    "WITH keyed AS (SELECT row_key, split_part(row_key, '_', 1) AS day, " + _COURSE_ID + " AS course_id, "
    "compacted_count AS published_value, click_count AS value FROM (" + COMPACTED_COUNTER_TOTALS + ") "
    "WHERE counter_table = 'course_clickcount' AND strpos(row_key, '_') > 0), "
    """
known AS (SELECT * FROM keyed WHERE course_id IS NOT NULL),
days AS (SELECT day, sum(value) AS total FROM known GROUP BY day HAVING bool_or(value <> published_value))
SELECT row_key, day, course_id, c.course_name AS name, published_value, value, 100 * value / nullif(total, 0) AS share_pct
FROM known JOIN days USING (day) LEFT JOIN course_catalog c USING (course_id)
"""
)
