"""The queries' results restated as DuckDB SQL over the stored tables.

Each constant is a complete statement over views named like the tables
(``access_lines``, ``cleaned_lines``, ``detail_current``, ``ip_lookups``,
``report_runs``, ``sent_summary``, ``spool_lines``). It shares no code with
the Spark jobs: the parsing rules are written again with DuckDB's own
string and date functions, so the tests compare two independent
implementations of the same rules.
"""

from __future__ import annotations

# Characters up to U+0020, removed by trimming.
_TRIM = "||".join(f"chr({c})" for c in range(0x21))

# The strict d/MMM/yyyy:HH:mm:ss stamp; the calendar check is try_strptime.
_STAMP = (
    "[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:"
    "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)

_MARKER = "'member.php?mod=register'"


def _parsed(source: str, logdate: str = "logdate") -> str:
    """CTEs ``_b``, ``_s``, ``_p``, ``parsed`` over ``source`` (needs ``line``)."""
    return f"""
_b AS (
  SELECT *, {logdate} AS _logdate,
         regexp_extract(line, '^[^\\[]*\\[(.*?[+-][0-9]{{4}})\\]', 1) AS _bracket,
         CASE WHEN strpos(line, '"') > 0 THEN regexp_extract(line, '"([^"]*)$', 1) ELSE line END AS _tail_raw
  FROM {source}
), _s AS (
  SELECT *,
         CASE WHEN length(_bracket) >= 5 THEN right(_bracket, 5) ELSE '' END AS _zone,
         trim(left(_bracket, greatest(length(_bracket) - 5, 0)), {_TRIM}) AS _stamp,
         trim(_tail_raw, {_TRIM}) AS _tail,
         strpos(line, '"') AS _q1,
         length(line) - length(_tail_raw) AS _ql
  FROM _b
), _p AS (
  SELECT *,
         CASE WHEN regexp_full_match(_stamp, '{_STAMP}') THEN try_strptime(_stamp, '%d/%b/%Y:%H:%M:%S') END AS _ts
  FROM _s
), _e AS (
  SELECT *,
         CASE WHEN _ts IS NULL THEN 'bad_time'
              WHEN NOT (_q1 > 0 AND _ql > _q1) THEN 'bad_request'
              WHEN strpos(_tail, ' ') = 0 THEN 'bad_tail' END AS error
  FROM _p
), parsed AS (
  SELECT _logdate AS logdate, file, line_no, line,
         CASE WHEN strpos(line, '- -') > 0 THEN trim(split_part(line, '- -', 1), {_TRIM})
              ELSE split_part(trim(line, {_TRIM}), ' ', 1) END AS ip,
         CASE WHEN error IS NULL THEN strftime(_ts, '%Y%m%d%H%M%S') END AS "time",
         CASE WHEN error IS NULL THEN _zone END AS tz_offset,
         CASE WHEN error IS NULL THEN substring(line, _q1 + 1, _ql - _q1 - 1) END AS request,
         CASE WHEN error IS NULL THEN split_part(_tail, ' ', 1) END AS status,
         CASE WHEN error IS NULL THEN split_part(_tail, ' ', 2) END AS traffic,
         error
  FROM _e
), _u AS (
  SELECT *,
         CASE WHEN starts_with(request, 'GET /') THEN substring(request, 6)
              WHEN starts_with(request, 'POST /') THEN substring(request, 7)
              ELSE request END AS _u1
  FROM parsed WHERE error IS NULL
), urls AS (
  SELECT logdate, file, line_no, ip, "time", request,
         CASE WHEN ends_with(_u1, ' HTTP/1.1') THEN left(_u1, length(_u1) - 9) ELSE _u1 END AS url
  FROM _u
), hits AS (
  SELECT logdate, file, line_no, ip, "time", url FROM urls
  WHERE NOT (starts_with(request, 'GET /static/') OR starts_with(request, 'GET /uc_server'))
)"""


def _summary(days_sql: str) -> str:
    """CTEs ``per_ip``, ``summary`` over ``hits`` for the days in ``days_sql``."""
    return f"""
, per_ip AS (
  SELECT logdate, ip, count(*) AS n FROM hits WHERE ip IS NOT NULL GROUP BY logdate, ip
), totals AS (
  SELECT logdate, count(*) AS pv, count(*) FILTER (WHERE contains(url, {_MARKER})) AS reguser FROM hits GROUP BY logdate
), ips AS (
  SELECT logdate, count(*) AS ip, count(*) FILTER (WHERE n = 1) AS jumper FROM per_ip GROUP BY logdate
), days AS ({days_sql}
), summary AS (
  SELECT d.logdate, coalesce(t.pv, 0) AS pv, coalesce(t.reguser, 0) AS reguser,
         coalesce(i.ip, 0) AS ip, coalesce(i.jumper, 0) AS jumper
  FROM days d LEFT JOIN totals t ON t.logdate IS NOT DISTINCT FROM d.logdate
              LEFT JOIN ips i ON i.logdate IS NOT DISTINCT FROM d.logdate
)"""


_ACCESS = "WITH " + _parsed("access_lines")
_ALL_DAYS = "SELECT DISTINCT logdate FROM access_lines"
_REPORT = _ACCESS + _summary(_ALL_DAYS)

PARSED_LINES_SQL = _ACCESS + """
SELECT logdate, file, line_no, ip, "time", tz_offset, request, status, traffic, error FROM parsed"""

REJECTED_LINES_SQL = _ACCESS + """
SELECT logdate, file, line_no, line, error FROM parsed WHERE error IS NOT NULL"""

REJECT_COUNTS_SQL = _ACCESS + """
SELECT logdate, error, count(*) AS lines FROM parsed WHERE error IS NOT NULL GROUP BY logdate, error"""

PAGE_REQUESTS_SQL = _ACCESS + """
SELECT logdate, file, line_no, ip, "time", request FROM parsed
WHERE error IS NULL AND NOT (starts_with(request, 'GET /static/') OR starts_with(request, 'GET /uc_server'))"""

REQUEST_URLS_SQL = _ACCESS + """
SELECT logdate, file, line_no, request, url FROM urls"""

HITS_SQL = _ACCESS + """
SELECT logdate, file, line_no, ip, "time", url FROM hits"""

REGISTRATION_HITS_SQL = _ACCESS + f"""
SELECT logdate, file, line_no, ip, "time", url FROM hits WHERE contains(url, {_MARKER})"""

DAILY_SUMMARY_SQL = _REPORT + """
SELECT logdate, pv, reguser, ip, jumper FROM summary"""

PAGE_VIEWS_SQL = _REPORT + "\nSELECT logdate, pv FROM summary"
REGISTRATIONS_SQL = _REPORT + "\nSELECT logdate, reguser FROM summary"
UNIQUE_IPS_SQL = _REPORT + "\nSELECT logdate, ip FROM summary"
BOUNCES_SQL = _REPORT + "\nSELECT logdate, jumper FROM summary"

SINGLE_HIT_IPS_SQL = _ACCESS + """
SELECT logdate, ip, count(*) AS times FROM hits WHERE ip IS NOT NULL GROUP BY logdate, ip HAVING count(*) = 1"""

IP_DAY_COUNTS_SQL = _ACCESS + f"""
SELECT logdate, ip, count(*) AS hits, count(*) FILTER (WHERE contains(url, {_MARKER})) AS registrations
FROM hits WHERE ip IS NOT NULL GROUP BY logdate, ip"""

DAY_SUMMARY_SQL = _ACCESS + _summary("SELECT '2025_03_14' AS logdate") + """
SELECT logdate, pv, reguser, ip, jumper FROM summary"""

BACKFILL_SUMMARY_SQL = _ACCESS + _summary(
    "SELECT strftime(d, '%Y_%m_%d') AS logdate "
    "FROM generate_series(DATE '2025-02-25', DATE '2025-04-05', INTERVAL 1 DAY) AS g(d)"
) + """
SELECT logdate, pv, reguser, ip, jumper FROM summary"""

_RUN_LABEL = "strftime(CAST(run_at AS DATE) - INTERVAL 1 DAY, '%Y_%m_%d')"

YESTERDAY_LABEL_SQL = f"""
SELECT run_id, run_at, {_RUN_LABEL} AS logdate FROM report_runs"""

RUN_SUMMARY_SQL = _ACCESS + _summary(f"SELECT DISTINCT {_RUN_LABEL} AS logdate FROM report_runs") + f"""
SELECT r.run_id, s.logdate, s.pv, s.reguser, s.ip, s.jumper
FROM report_runs r JOIN summary s ON s.logdate = {_RUN_LABEL}"""

HIT_TEXT_LINES_SQL = _ACCESS + """
SELECT logdate, file, line_no,
       concat_ws(chr(9), coalesce(ip, ''), coalesce("time", ''), coalesce(url, '')) AS value
FROM hits"""

TEXT_FIELDS_SQL = """
SELECT logdate, file, line_no, f[1] AS ip, f[2] AS "time", f[3] AS url
FROM (SELECT *, string_split(value, chr(9)) AS f FROM cleaned_lines)"""

SUMMARY_LINES_SQL = _REPORT + """
SELECT logdate, concat_ws(chr(1), logdate, pv, reguser, ip, jumper) AS value FROM summary"""

UNSENT_SUMMARY_SQL = _REPORT + """
SELECT logdate, pv, reguser, ip, jumper FROM summary s
WHERE NOT EXISTS (SELECT 1 FROM sent_summary t WHERE t.logdate = s.logdate)"""

REFRESHED_REPORTING_SQL = _REPORT + """
SELECT logdate, pv, reguser, ip, jumper FROM summary
UNION ALL
SELECT logdate, pv, reguser, ip, jumper FROM sent_summary t
WHERE NOT EXISTS (SELECT 1 FROM summary s WHERE s.logdate = t.logdate)"""

NIGHTLY_APPENDED_SQL = _ACCESS + _summary(
    f"SELECT DISTINCT {_RUN_LABEL} AS logdate FROM report_runs "
    f"WHERE NOT EXISTS (SELECT 1 FROM sent_summary t WHERE t.logdate = {_RUN_LABEL})"
) + """
SELECT logdate, pv, reguser, ip, jumper FROM summary"""


def _records(source: str) -> str:
    """CTEs ``records`` (complete three-field lines) and ``keyed`` over ``source``."""
    return f"""
records AS (
  SELECT logdate, file, line_no, f[1] AS ip, f[2] AS "time", f[3] AS url
  FROM (SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM {source})
  WHERE len(f) = 3
), keyed AS (
  SELECT *, ip || ':' || coalesce(day, '') AS row_key FROM (
    SELECT *, CASE WHEN regexp_full_match("time", '[0-9]{{14}}')
                    AND try_strptime("time", '%Y%m%d%H%M%S') IS NOT NULL THEN left("time", 8) END AS day
    FROM records)
), winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY file DESC, line_no DESC) AS _rank FROM keyed)
  WHERE _rank = 1
)"""


_CLEANED = "WITH " + _records("cleaned_lines")

COMPLETE_RECORDS_SQL = _CLEANED + """
SELECT logdate, file, line_no, ip, "time", url FROM records"""

KEYED_RECORDS_SQL = _CLEANED + """
SELECT file, line_no, row_key, ip, "time", url, day FROM keyed"""

LAST_RECORD_PER_KEY_SQL = _CLEANED + """
SELECT row_key, ip, "time", url, day, file, line_no FROM winners"""

_LOADED = _CLEANED + """
, loaded AS (
  SELECT row_key, ip, "time", url, day FROM winners
  UNION ALL
  SELECT row_key, ip, "time", url, day FROM detail_current d
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.row_key = d.row_key)
)"""

LOADED_DETAIL_SQL = _LOADED + """
SELECT row_key, ip, "time", url, day FROM loaded"""

DAY_BY_DAY_DETAIL_SQL = _CLEANED + """
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY logdate DESC, file DESC, line_no DESC) AS _r FROM keyed)
  WHERE _r = 1
)
SELECT row_key, ip, "time", url, day FROM latest
UNION ALL
SELECT row_key, ip, "time", url, day FROM detail_current d
WHERE NOT EXISTS (SELECT 1 FROM latest w WHERE w.row_key = d.row_key)"""

DETAIL_FROM_HITS_SQL = _ACCESS + """
, hit_text AS (
  SELECT logdate, file, line_no,
         concat_ws(chr(9), coalesce(ip, ''), coalesce("time", ''), coalesce(url, '')) AS value
  FROM hits
), """ + _records("hit_text").lstrip() + """
SELECT row_key, ip, "time", url, day FROM winners"""

DETAIL_ROWS_SQL = """
SELECT row_key, ip, "time", url, day FROM detail_current"""


def _matches(rows: str, columns: str, bounded_rule: str) -> str:
    return f"""
SELECT l.lookup_id, {columns}
FROM ip_lookups l JOIN {rows} r
  ON (l.ip IS NULL OR l.ip = r.ip)
 AND (l.start_time IS NULL OR r."time" >= l.start_time)
 AND (l.end_time IS NULL OR r."time" < l.end_time)
 AND ({bounded_rule})"""


_DETAIL_COLS = 'r.row_key, r.ip, r."time", r.url, r.day'
_DETAIL_RULE = "r.day IS NOT NULL OR (l.start_time IS NULL AND l.end_time IS NULL)"

HIT_LOOKUPS_SQL = _ACCESS + _matches("hits", 'r.logdate, r.file, r.line_no, r.ip, r."time", r.url', "TRUE")

DETAIL_LOOKUPS_SQL = _matches("detail_current", _DETAIL_COLS, _DETAIL_RULE)

LOADED_DETAIL_LOOKUPS_SQL = _LOADED + _matches("loaded", _DETAIL_COLS, _DETAIL_RULE)

ARRIVAL_BUCKETS_SQL = """
SELECT file, arrived_at,
       date_trunc('hour', arrived_at) + to_minutes(CAST(minute(arrived_at) // 10 * 10 AS BIGINT)) AS bucket,
       strftime(arrived_at, '%Y-%m-%d') AS ingest_date
FROM (SELECT file, min(arrived_at) AS arrived_at FROM spool_lines GROUP BY file)"""

# Building blocks for statements over spool_lines, whose log day is in the file name.
SPOOL_LOGDATE = "regexp_extract(file, 'access_(.*)_[0-9]{2}00\\.log$', 1)"
SPOOL_PARSED = "WITH " + _parsed("spool_lines", SPOOL_LOGDATE)
SPOOL_DAYS = f"SELECT DISTINCT {SPOOL_LOGDATE} AS logdate FROM spool_lines"
SPOOL_REPORT = SPOOL_PARSED + _summary(SPOOL_DAYS)

# Detail rows of the exact day (and address, if given) that a lookup names.
DAY_LOOKUPS_SQL = f"""
SELECT l.lookup_id, {_DETAIL_COLS}
FROM day_lookups l JOIN detail_current r ON l.day = r.day AND (l.ip IS NULL OR l.ip = r.ip)"""

STREAMED_DETAIL_SQL = SPOOL_PARSED + """
, hit_text AS (
  SELECT logdate, file, line_no,
         concat_ws(chr(9), coalesce(ip, ''), coalesce("time", ''), coalesce(url, '')) AS value
  FROM hits
), """ + _records("hit_text").lstrip() + """
SELECT row_key, ip, "time", url, day FROM winners
UNION ALL
SELECT row_key, ip, "time", url, day FROM detail_current d
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.row_key = d.row_key)"""

# Visitors by the day they were first seen and each day they came.
RETENTION_SQL = _ACCESS + """
, days AS (SELECT DISTINCT ip, logdate FROM hits WHERE ip IS NOT NULL)
SELECT first_day, logdate, count(*) AS visitors
FROM (SELECT logdate, min(logdate) OVER (PARTITION BY ip) AS first_day FROM days)
GROUP BY ALL"""

TRAFFIC_CUBE_SQL = _ACCESS + f"""
, cells AS (
  SELECT logdate, substr("time", 9, 2) AS hour, split_part(url, '?', 1) AS page, ip,
         contains(url, {_MARKER})::INT AS r
  FROM hits
), counted AS (
  SELECT grouping_id(logdate, hour, page) AS g, logdate, hour, page, ip, count(*) AS n, sum(r) AS r
  FROM cells
  GROUP BY GROUPING SETS ((ip), (logdate, ip), (hour, ip), (page, ip), (logdate, hour, ip), (logdate, page, ip),
                          (hour, page, ip), (logdate, hour, page, ip))
)
SELECT logdate, hour, page, sum(n)::BIGINT AS pv, sum(r)::BIGINT AS reguser, count(ip) AS ip,
       count(*) FILTER (WHERE n = 1 AND ip IS NOT NULL) AS jumper
FROM counted GROUP BY g, logdate, hour, page"""

SENT_CHECK_SQL = _REPORT + """
, compared AS (
  SELECT coalesce(r.logdate, s.logdate) AS logdate, s.logdate IS NOT NULL AS sent, r.logdate IS NOT NULL AS reported,
         (s.pv, s.reguser, s.ip, s.jumper) IS DISTINCT FROM (r.pv, r.reguser, r.ip, r.jumper) AS differs
  FROM summary r FULL JOIN sent_summary s ON r.logdate = s.logdate
)
SELECT logdate, count(*) FILTER (WHERE sent) AS sent_rows,
       CASE WHEN bool_or(reported) THEN count(*) FILTER (WHERE sent AND differs) END AS stale_rows
FROM compared GROUP BY logdate"""

_VISITS = _ACCESS + """
, _placed AS (
  SELECT *, epoch(strptime("time", '%Y%m%d%H%M%S')) AS _at FROM hits WHERE ip IS NOT NULL
), _paused AS (
  SELECT *, coalesce(_at - lag(_at) OVER w >= 1800, TRUE) AS _begins FROM _placed
  WINDOW w AS (PARTITION BY ip ORDER BY _at, file, line_no)
), in_visits AS (
  SELECT *, count(*) FILTER (WHERE _begins) OVER (PARTITION BY ip ORDER BY _at, file, line_no ROWS UNBOUNDED PRECEDING) AS visit
  FROM _paused
)"""

VISITS_SQL = _VISITS + """
SELECT ip, min("time") AS start_time, max("time") AS end_time, count(*) AS hits,
       arg_min(url, (_at, file, line_no)) AS entry_url, arg_max(url, (_at, file, line_no)) AS exit_url
FROM in_visits GROUP BY ip, visit"""

STEP_REACH_SQL = _VISITS + f"""
, v AS (
  SELECT ip, visit, min("time")[:8] AS day,
         min((_at, file, line_no)) FILTER (WHERE contains(url, 'forum.php?mod=forumdisplay')) AS one
  FROM in_visits GROUP BY ip, visit
), w AS (
  SELECT v.ip, v.visit, day, one, min((_at, file, line_no)) AS two
  FROM v LEFT JOIN in_visits h ON h.ip = v.ip AND h.visit = v.visit AND (_at, file, line_no) > one
       AND contains(url, 'forum.php?mod=viewthread')
  GROUP BY ALL
), x AS (
  SELECT w.ip, day, one IS NOT NULL AS a, count(h.ip) FILTER (WHERE h.ip IS NOT NULL) > 0 AS c, bool_or(two._at IS NOT NULL) AS b
  FROM (SELECT ip, visit, day, one, CASE WHEN two[1] IS NOT NULL THEN {{'_at': two[1], 'f': two[2], 'l': two[3]}} END AS two FROM w) w
  LEFT JOIN in_visits h ON h.ip = w.ip AND h.visit = w.visit AND (h._at, h.file, h.line_no) > (two._at, two.f, two.l)
       AND contains(h.url, {_MARKER})
  GROUP BY w.ip, w.visit, day, one
), r AS (SELECT ip, day, a::INT + (a AND b)::INT + (a AND b AND c)::INT AS reached FROM x)
SELECT day, s::INTEGER AS step, count(*) FILTER (WHERE reached >= s) AS visits,
       count(DISTINCT ip) FILTER (WHERE reached >= s) AS ips
FROM r, range(4) t(s) GROUP BY day, s"""

UNUSUAL_DAYS_SQL = _REPORT + """
, dated AS (
  SELECT *, dayofweek(try_strptime(logdate, '%Y_%m_%d')) AS weekday FROM summary
  WHERE regexp_full_match(logdate, '[0-9]{4}_[0-9]{2}_[0-9]{2}') AND try_strptime(logdate, '%Y_%m_%d') IS NOT NULL
), values_of AS (
  SELECT logdate, weekday, unnest(['pv', 'reguser', 'ip', 'jumper']) AS figure, unnest([pv, reguser, ip, jumper]) AS value FROM dated
), compared AS (SELECT *, median(value) OVER (PARTITION BY weekday, figure) AS usual FROM values_of)
SELECT logdate, figure, value, usual, 5 * abs(value - usual) > usual AS unusual FROM compared"""

BUSIEST_PAGES_SQL = _ACCESS + """
SELECT logdate, url, count(*) AS hits FROM hits GROUP BY logdate, url"""

REQUEST_PEAKS_SQL = _ACCESS + """
, once AS (
  SELECT DISTINCT file, line_no, ip, "time", epoch(strptime("time", '%Y%m%d%H%M%S'))::BIGINT AS _at FROM hits WHERE ip IS NOT NULL
), ahead AS (
  SELECT ip, "time", count(*) OVER (PARTITION BY ip ORDER BY _at RANGE BETWEEN CURRENT ROW AND 599 FOLLOWING) AS n FROM once
), best AS (SELECT *, max(n) OVER (PARTITION BY ip) AS most FROM ahead)
SELECT ip, n AS peak_hits, min("time") AS peak_start FROM best WHERE n = most GROUP BY ip, n"""

LOG_ARRIVALS_SQL = """
WITH named AS (
  SELECT left(file, length(file) - 27) AS server, strptime(substr(file, length(file) - 18, 10), '%Y_%m_%d')::DATE AS day,
         substr(file, length(file) - 7, 2) AS hour, arrived_at
  FROM spool_lines
  WHERE regexp_matches(file, '._access_[0-9]{4}_[0-9]{2}_[0-9]{2}_([01][0-9]|2[0-3])00[.]log$')
    AND try_strptime(substr(file, length(file) - 18, 10), '%Y_%m_%d') IS NOT NULL
), expected AS (
  SELECT server, day::DATE AS day, h
  FROM (SELECT DISTINCT server FROM named),
       (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM named), range(24) t(h)
)
SELECT e.server, strftime(e.day, '%Y_%m_%d') AS logdate,
       coalesce(string_agg(DISTINCT lpad(h::VARCHAR, 2, '0'), ',' ORDER BY lpad(h::VARCHAR, 2, '0')) FILTER (WHERE hour IS NULL), '')
         AS missing_hours,
       CASE WHEN count(*) FILTER (WHERE hour IS NULL) = 0 THEN max(arrived_at) END AS complete_at
FROM expected e LEFT JOIN named n ON n.server = e.server AND n.day = e.day AND n.hour::INT = h
GROUP BY e.server, e.day"""
