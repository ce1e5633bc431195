"""DuckDB SQL stating what the access-log queries return.

Each constant is a complete query over views named after the tables
(``access_log``, ``course_catalog``).  It re-implements the cleaning rules in
a second engine, so tests can compare the Spark queries with it.
"""

# Every record with its parsed fields, reject reason and click flag.
PARSED_ACCESS_LOG = r"""
WITH f AS (
  SELECT topic, kafka_partition, record_offset, record_ts, record_key, value,
         string_split(rtrim(value, chr(9)), chr(9)) AS p
  FROM access_log
), g AS (
  SELECT *, p[1] AS ip, p[2] AS log_time, p[3] AS request, p[4] AS status_text,
         p[5] AS referrer, len(p) AS n_fields,
         string_split(rtrim(p[3], ' '), ' ')[2] AS url
  FROM f
), h AS (
  SELECT *, starts_with(url, '/class') AS is_course_url,
         string_split(rtrim(url, '/'), '/')[3] AS piece
  FROM g
), i AS (
  SELECT *,
    CASE WHEN strpos(piece, '.') > 0 THEN regexp_extract(piece, '(?s)^(.*)\.', 1) END AS id_text,
    CASE WHEN regexp_full_match(log_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(log_time, '%Y-%m-%d %H:%M:%S') END AS local_time,
    CASE WHEN regexp_full_match(status_text, '[+-]?[0-9]+')
         THEN TRY_CAST(status_text AS INTEGER) END AS status_code
  FROM h
), j AS (
  SELECT *,
    CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS INTEGER) END AS course_id
  FROM i
), k AS (
  SELECT *,
    CASE WHEN value IS NULL OR n_fields < 5 THEN 'fields'
         WHEN url IS NULL THEN 'request'
         WHEN is_course_url AND course_id IS NULL THEN 'course'
         WHEN local_time IS NULL THEN 'time'
         WHEN status_code IS NULL THEN 'status' END AS reject_reason
  FROM j
)
SELECT *,
  timezone('UTC', local_time) AS event_time,
  strftime(local_time, '%Y%m%d%H%M%S') AS compact_time,
  strftime(local_time, '%Y%m%d') AS day,
  (reject_reason IS NULL AND is_course_url AND course_id <> 0) AS is_click
FROM k
"""

# Distinct clicks (copies of a position count once).
CLICKS = (
    "WITH parsed AS (" + PARSED_ACCESS_LOG + ") "
    "SELECT DISTINCT topic, kafka_partition, record_offset, record_ts, ip, event_time, "
    "compact_time, day, course_id, status_code, referrer FROM parsed WHERE is_click"
)

# Host of a referrer as the click queries define it.
_HOST = (
    "nullif(regexp_extract(replace(referrer, '//', '/'), '^[^/]*/([^/]*)/+[^/]', 1), '')"
)


def _with_clicks(select: str) -> str:
    return "WITH clicks AS (" + CLICKS + ") " + select


PARSE_ACCESS_LOGS = _with_clicks(
    "SELECT topic, kafka_partition, record_offset, ip, event_time, compact_time, day, "
    "course_id, status_code, referrer FROM clicks"
)

ACCESS_LOG_REJECTS = (
    "WITH parsed AS (" + PARSED_ACCESS_LOG + ") "
    "SELECT DISTINCT topic, kafka_partition, record_offset, value, reject_reason "
    "FROM parsed WHERE reject_reason IS NOT NULL"
)

NORMALIZE_LOG_TIMES = (
    "WITH parsed AS (" + PARSED_ACCESS_LOG + ") "
    "SELECT DISTINCT topic, kafka_partition, record_offset, log_time, event_time, "
    "epoch_ms(local_time) AS event_ms, compact_time, day FROM parsed WHERE value IS NOT NULL"
)

COURSE_CLICKS = (
    "WITH parsed AS (" + PARSED_ACCESS_LOG + ") "
    "SELECT DISTINCT topic, kafka_partition, record_offset, url, course_id FROM parsed "
    "WHERE value IS NOT NULL AND n_fields >= 3 AND is_course_url AND course_id <> 0"
)

REFERRED_CLICKS = _with_clicks(
    "SELECT topic, kafka_partition, record_offset, day, " + _HOST + " AS host, course_id "
    "FROM clicks WHERE " + _HOST + " IS NOT NULL"
)

DAILY_COURSE_CLICKS = _with_clicks(
    "SELECT day, course_id, count(*) AS click_count FROM clicks GROUP BY day, course_id"
)

DAILY_REFERRER_CLICKS = _with_clicks(
    "SELECT day, " + _HOST + " AS host, course_id, count(*) AS click_count FROM clicks "
    "WHERE " + _HOST + " IS NOT NULL GROUP BY ALL"
)

DEDUPE_REDELIVERED_RECORDS = (
    "SELECT topic, kafka_partition, record_offset, any_value(record_ts) AS record_ts, "
    "any_value(record_key) AS record_key, any_value(value) AS value, count(*) AS copies "
    "FROM access_log GROUP BY topic, kafka_partition, record_offset"
)

DAILY_UNIQUE_VISITORS = _with_clicks(
    "SELECT day, course_id, count(DISTINCT ip) AS visitors, count(*) AS clicks "
    "FROM clicks GROUP BY day, course_id"
)

HOURLY_COURSE_CLICKS = _with_clicks(
    "SELECT day, CAST(substr(compact_time, 9, 2) AS INTEGER) AS hour, course_id, "
    "count(*) AS click_count FROM clicks GROUP BY ALL"
)

MINUTE_CLICK_COUNTS = _with_clicks(
    "SELECT date_trunc('minute', event_time) AS minute_start, course_id, "
    "count(*) AS click_count FROM clicks GROUP BY ALL"
)

ARRIVAL_BATCH_CLICKS = _with_clicks(
    "SELECT to_timestamp(floor(epoch(record_ts) / 60) * 60) AS batch_start, day, course_id, "
    "count(*) AS click_count FROM clicks GROUP BY ALL"
)

STATUS_CODE_BREAKDOWN = _with_clicks(
    "SELECT day, course_id, status_code, count(*) AS click_count FROM clicks GROUP BY ALL"
)

ERROR_RATE_BY_COURSE = _with_clicks(
    "SELECT course_id, count(*) AS clicks, "
    "count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS error_clicks, "
    "(count(*) FILTER (WHERE status_code BETWEEN 500 AND 599))::DOUBLE / count(*) AS error_rate "
    "FROM clicks GROUP BY course_id"
)

REFERRED_SHARE_BY_COURSE = _with_clicks(
    "SELECT day, course_id, count(*) AS clicks, "
    "count(*) FILTER (WHERE " + _HOST + " IS NOT NULL) AS referred, "
    "(count(*) FILTER (WHERE " + _HOST + " IS NOT NULL))::DOUBLE / count(*) AS referred_share "
    "FROM clicks GROUP BY day, course_id"
)

SEARCH_KEYWORD_CLICKS = _with_clicks(
    "SELECT day, keyword, count(*) AS click_count FROM ("
    "  SELECT day, nullif(CASE WHEN strpos(piece, '=') > 0 "
    "         THEN substr(piece, strpos(piece, '=') + 1) END, '') AS keyword"
    "  FROM (SELECT day, list_filter("
    "          string_split(CASE WHEN strpos(referrer, '?') > 0 "
    "                            THEN substr(referrer, strpos(referrer, '?') + 1) END, '&'),"
    "          lambda x: split_part(x, '=', 1) IN ('wd', 'q', 'query', 'p'))[1] AS piece"
    "        FROM clicks)"
    ") WHERE keyword IS NOT NULL GROUP BY day, keyword"
)

LATE_CLICK_PROFILE = _with_clicks(
    "SELECT day, count(*) AS clicks, "
    "count(*) FILTER (WHERE epoch(record_ts) - epoch(event_time) > 3600) AS late_clicks, "
    "max(epoch(record_ts) - epoch(event_time))::DOUBLE AS max_lateness_s "
    "FROM clicks GROUP BY day"
)

COURSE_TRAFFIC_BY_ARRIVAL_DELAY = _with_clicks(
    "SELECT day, course_id, "
    "CASE WHEN epoch(record_ts) - epoch(event_time) <= 60 THEN 'on_time' "
    "     WHEN floor(epoch(record_ts) / 86400) = floor(epoch(event_time) / 86400) THEN 'late' "
    "     ELSE 'after_day' END AS class, count(*) AS click_count FROM clicks GROUP BY ALL"
)

TOP_COURSES_PER_DAY = (
    "SELECT day, rank, course_id, click_count FROM ("
    "  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY click_count DESC, course_id) AS INTEGER) AS rank"
    "  FROM (" + DAILY_COURSE_CLICKS + ")) WHERE rank <= 3"
)

TOP_REFERRER_HOSTS = _with_clicks(
    "SELECT day, rank, host, click_count FROM ("
    "  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY click_count DESC, host) AS INTEGER) AS rank"
    "  FROM (SELECT day, " + _HOST + " AS host, count(*) AS click_count FROM clicks"
    "        WHERE " + _HOST + " IS NOT NULL GROUP BY ALL)) WHERE rank <= 5"
)

TOP_CLIENT_IPS = _with_clicks(
    "SELECT day, rank, ip, click_count, click_count::DOUBLE / day_clicks AS share FROM ("
    "  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY click_count DESC, ip) AS INTEGER) AS rank,"
    "         sum(click_count) OVER (PARTITION BY day) AS day_clicks"
    "  FROM (SELECT day, ip, count(*) AS click_count FROM clicks GROUP BY ALL)) WHERE rank <= 10"
)

UNKNOWN_COURSE_CLICKS = _with_clicks(
    "SELECT course_id, count(*) AS clicks, min(day) AS first_day, max(day) AS last_day "
    "FROM clicks WHERE course_id NOT IN (SELECT course_id FROM course_catalog) GROUP BY course_id"
)

ATTACH_COURSE_NAMES = (
    "SELECT d.day, d.course_id, c.course_name, d.click_count FROM ("
    + DAILY_COURSE_CLICKS
    + ") d LEFT JOIN course_catalog c USING (course_id)"
)

CLICK_SHARES = (
    "SELECT day, course_id, click_count, "
    "100.0 * click_count / sum(click_count) OVER (PARTITION BY day) AS share_pct "
    "FROM (" + DAILY_COURSE_CLICKS + ")"
)

PUBLISH_KAFKA = (
    "SELECT value FROM (SELECT DISTINCT topic, kafka_partition, record_offset, value "
    "FROM access_log) WHERE value IS NOT NULL"
)

TOPIC_BATCH_RECORD_COUNTS = (
    "WITH per AS ("
    "  SELECT CAST(floor(epoch(record_ts) / 5) * 5 AS BIGINT) AS s, count(*) AS n"
    "  FROM (SELECT DISTINCT topic, kafka_partition, record_offset, record_ts FROM access_log)"
    "  GROUP BY 1), "
    "rng AS (SELECT unnest(range(min(s), max(s) + 5, 5)) AS s FROM per) "
    "SELECT to_timestamp(rng.s) AS batch_start, coalesce(per.n, 0) AS record_count "
    "FROM rng LEFT JOIN per USING (s)"
)

REJECT_REASON_COUNTS = (
    "WITH parsed AS (" + PARSED_ACCESS_LOG + ") "
    "SELECT strftime(record_ts, '%Y%m%d') AS arrival_day, reject_reason, count(*) AS records "
    "FROM (SELECT DISTINCT topic, kafka_partition, record_offset, record_ts, reject_reason "
    "      FROM parsed WHERE reject_reason IS NOT NULL) GROUP BY ALL"
)

REDELIVERY_RATE_BY_PARTITION = (
    "SELECT topic, kafka_partition, sum(copies)::BIGINT AS rows_received, count(*) AS records, "
    "count(*) FILTER (WHERE copies > 1) AS redelivered_records, "
    "(count(*) FILTER (WHERE copies > 1))::DOUBLE / count(*) AS redelivered_share "
    "FROM (SELECT topic, kafka_partition, record_offset, count(*) AS copies FROM access_log GROUP BY ALL) "
    "GROUP BY topic, kafka_partition"
)

COURSE_CLICKS_BY_CATEGORY = (
    "SELECT d.day, c.category, c.course_id IS NOT NULL AS listed, "
    "sum(d.click_count)::BIGINT AS click_count, count(*) AS courses "
    "FROM (" + DAILY_COURSE_CLICKS + ") d LEFT JOIN course_catalog c USING (course_id) "
    "GROUP BY d.day, c.category, c.course_id IS NOT NULL"
)

KEYWORD_CLICKS_BY_HOST = _with_clicks(
    "SELECT day, host, keyword, count(*) AS click_count FROM ("
    "  SELECT day, " + _HOST + " AS host, nullif(CASE WHEN strpos(piece, '=') > 0 "
    "         THEN substr(piece, strpos(piece, '=') + 1) END, '') AS keyword"
    "  FROM (SELECT day, referrer, list_filter("
    "          string_split(CASE WHEN strpos(referrer, '?') > 0 "
    "                            THEN substr(referrer, strpos(referrer, '?') + 1) END, '&'),"
    "          lambda x: split_part(x, '=', 1) IN ('wd', 'q', 'query', 'p'))[1] AS piece"
    "        FROM clicks)"
    ") WHERE host IS NOT NULL AND keyword IS NOT NULL GROUP BY day, host, keyword"
)

STATUS_CLASS_BY_DAY = _with_clicks(
    "SELECT day, CASE WHEN status_code BETWEEN 200 AND 299 THEN '2xx' "
    "WHEN status_code BETWEEN 300 AND 399 THEN '3xx' WHEN status_code BETWEEN 400 AND 499 THEN '4xx' "
    "WHEN status_code BETWEEN 500 AND 599 THEN '5xx' ELSE 'other' END AS status_class, "
    "count(*) AS click_count FROM clicks GROUP BY ALL"
)

VISITOR_RETENTION = (
    "WITH visits AS (SELECT DISTINCT ip, strptime(day, '%Y%m%d')::DATE AS d FROM (" + CLICKS + ")), "
    """
cohorts AS (SELECT ip, min(d) AS c FROM visits GROUP BY ip),
sizes AS (SELECT c, count(*) AS n FROM cohorts GROUP BY c)
SELECT strftime(c, '%Y%m%d') AS cohort_day, (d - c)::INTEGER AS days_later, n AS cohort_size,
       count(*) AS visitors, count(*) / n AS retained_share
FROM visits JOIN cohorts USING (ip) JOIN sizes USING (c)
GROUP BY c, d, n
"""
)

REFERRER_ATTRIBUTION = (
    "WITH clicks AS (SELECT *, " + _HOST + " AS host FROM (" + CLICKS + ")), "
    """
paused AS (
  SELECT *, coalesce(event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE, true) AS opens
  FROM clicks WINDOW w AS (PARTITION BY ip ORDER BY event_time, topic, kafka_partition, record_offset)
), sessions AS (
  SELECT *, sum(opens::INTEGER) OVER w AS session
  FROM paused WINDOW w AS (PARTITION BY ip ORDER BY event_time, topic, kafka_partition, record_offset)
), credited AS (
  SELECT day, course_id, host IS NOT NULL AS landed, last_value(host IGNORE NULLS) OVER w AS host
  FROM sessions
  WINDOW w AS (PARTITION BY ip, session ORDER BY event_time, topic, kafka_partition, record_offset
               ROWS UNBOUNDED PRECEDING)
)
SELECT day, host, course_id, count(*) FILTER (landed) AS landing_clicks,
       count(*) FILTER (NOT landed) AS followup_clicks
FROM credited WHERE host IS NOT NULL GROUP BY day, host, course_id
"""
)

COURSE_CLICK_ALERTS = (
    "WITH daily AS (SELECT strptime(day, '%Y%m%d')::DATE AS d, course_id, count(*) AS n FROM (" + CLICKS + ") GROUP BY ALL), "
    """
days AS (SELECT unnest(generate_series(min(d) + 7, max(d), INTERVAL 1 DAY))::DATE AS d FROM daily),
sums AS (
  SELECT days.d, course_id, sum(CASE WHEN daily.d = days.d THEN n ELSE 0 END)::BIGINT AS click_count,
         sum(CASE WHEN daily.d < days.d THEN n ELSE 0 END) / 7 AS expected
  FROM days JOIN daily ON daily.d BETWEEN days.d - 7 AND days.d
  GROUP BY days.d, course_id
)
SELECT strftime(d, '%Y%m%d') AS day, course_id, click_count, expected,
       CASE WHEN click_count > 2 * expected THEN 'spike'
            WHEN click_count < expected / 2 THEN 'drop' ELSE 'normal' END AS alert
FROM sums
"""
)

# The five listed courses that share most visits (address and day) with each course.
RELATED_COURSES = (
    "WITH visits AS (SELECT DISTINCT ip, day, course_id FROM (" + CLICKS + ") JOIN course_catalog USING (course_id)), "
    """
sizes AS (SELECT course_id, count(*) AS n FROM visits GROUP BY course_id),
pairs AS (
  SELECT a.course_id, b.course_id AS related_course_id, count(*) AS shared_visits
  FROM visits a JOIN visits b ON a.ip = b.ip AND a.day = b.day AND a.course_id <> b.course_id GROUP BY ALL
), judged AS (
  SELECT p.*, p.shared_visits / (s.n + r.n - p.shared_visits) AS similarity
  FROM pairs p JOIN sizes s ON s.course_id = p.course_id JOIN sizes r ON r.course_id = p.related_course_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY similarity DESC, related_course_id)::INTEGER AS rank FROM judged
)
SELECT r.course_id, rank, related_course_id, c.course_name AS related_name, shared_visits, similarity
FROM ranked r JOIN course_catalog c ON c.course_id = related_course_id WHERE rank <= 5
"""
)

# Visits that view the course list, then a course page, then a lesson.
COURSE_FUNNEL = (
    "WITH views AS (SELECT ip, day, event_time, is_click, url LIKE '/learn/%' AS is_lesson, "
    "split_part(url, '?', 1) = '/course/list' AS is_list FROM (" + PARSED_ACCESS_LOG + ") WHERE reject_reason IS NULL), "
    """
lists AS (SELECT ip, day, min(event_time) AS listed FROM views WHERE is_list GROUP BY ALL),
courses AS (
  SELECT ip, day, min(event_time) AS opened FROM views JOIN lists USING (ip, day)
  WHERE is_click AND event_time >= listed GROUP BY ALL
), lessons AS (
  SELECT DISTINCT ip, day, true AS learnt FROM views JOIN courses USING (ip, day) WHERE is_lesson AND event_time >= opened
)
SELECT day, count(*) AS list_visits, count(opened) AS course_visits, count(learnt) AS lesson_visits,
       count(learnt) / count(*) AS completion
FROM lists LEFT JOIN courses USING (ip, day) LEFT JOIN lessons USING (ip, day) GROUP BY day
"""
)

# Clicks of addresses with a session on ten or more courses, and of all others.
CRAWLER_FREE_CLICKS = (
    "WITH clicks AS (" + CLICKS + "), "
    """
paused AS (
  SELECT *, coalesce(event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE, true) AS opens
  FROM clicks WINDOW w AS (PARTITION BY ip ORDER BY event_time)
), sessions AS (
  SELECT *, sum(opens::INTEGER) OVER (PARTITION BY ip ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session FROM paused
), crawlers AS (
  SELECT DISTINCT ip FROM (SELECT ip FROM sessions GROUP BY ip, session HAVING count(DISTINCT course_id) >= 10)
)
SELECT day, course_id, count(*) AS click_count, count(*) FILTER (ip IN (FROM crawlers)) AS crawler_clicks,
       count(*) FILTER (ip NOT IN (FROM crawlers)) AS human_clicks
FROM clicks GROUP BY day, course_id
"""
)
