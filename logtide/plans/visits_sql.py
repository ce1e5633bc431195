"""DuckDB SQL stating what the visit and blocklist queries return."""

KEYED_VISITS = (
    "SELECT visit_id, line, string_split(rtrim(line, ','), ',')[2] AS key, "
    "string_split(line, ',')[1] AS day FROM visit_lines"
)

_BLOCKED = "SELECT DISTINCT entry AS key FROM blocklist WHERE list_name = 'visitors' AND entry IS NOT NULL"

KEY_BY_FIELD = "SELECT visit_id, key, line FROM (" + KEYED_VISITS + ")"

FILTER_BLOCKLIST = (
    "SELECT visit_id, key, line FROM (" + KEYED_VISITS + ") "
    "WHERE key IS NOT NULL AND key NOT IN (" + _BLOCKED + ")"
)

BLOCKLIST_REJECTS = "SELECT visit_id, line FROM (" + KEYED_VISITS + ") WHERE key IS NULL"

BLOCKED_VISIT_COUNTS = (
    "SELECT day, key, count(*) AS blocked_visits FROM (" + KEYED_VISITS + ") "
    "WHERE key IN (" + _BLOCKED + ") GROUP BY day, key"
)

VISITOR_DAILY_COUNTS = (
    "SELECT day, key, count(*) AS visits FROM (" + KEYED_VISITS + ") "
    "WHERE key IS NOT NULL AND key NOT IN (" + _BLOCKED + ") GROUP BY day, key"
)
