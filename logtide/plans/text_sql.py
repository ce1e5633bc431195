"""DuckDB SQL stating what the text queries return, where SQL can.

Most text queries decode bodies with U+FFFD replacement, which DuckDB cannot
express; they are checked against a brute-force computation instead.
"""

# Distinct messages per batch id, every id from the smallest to the largest.
BATCH_RECORD_COUNTS = (
    "WITH per AS (SELECT batch_id, count(DISTINCT event_id) AS n FROM text_events GROUP BY batch_id), "
    "rng AS (SELECT unnest(range(min(batch_id), max(batch_id) + 1)) AS batch_id FROM per) "
    "SELECT rng.batch_id, coalesce(per.n, 0) AS record_count FROM rng LEFT JOIN per USING (batch_id)"
)

# Silences of over 30 minutes between an agent's messages, or up to the end of the log.
AGENT_OUTAGES = """
WITH sent AS (SELECT DISTINCT agent, sent_ts FROM text_events WHERE agent IS NOT NULL),
silences AS (
  SELECT agent, sent_ts AS silent_from, lead(sent_ts) OVER (PARTITION BY agent ORDER BY sent_ts) AS silent_until
  FROM sent
)
SELECT agent, silent_from, silent_until,
       (epoch_us(coalesce(silent_until, (SELECT max(sent_ts) FROM text_events))) - epoch_us(silent_from)) / 1e6 AS silence_s
FROM silences
WHERE coalesce(silent_until, (SELECT max(sent_ts) FROM text_events)) > silent_from + INTERVAL 30 MINUTE
"""
