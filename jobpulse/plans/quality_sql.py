"""DuckDB SQL that states what the data-quality reports return, used to test them."""

from jobpulse.plans.funnel_sql import wire_events_cte
from jobpulse.schemas import RAW_COLUMNS, RAW_NAMES

_V1 = "'[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'"
_SHAPE = "'[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'"


def _key_time(col: str) -> str:
    """Unix seconds (floored) of a version-1 UUID column, NULL for any other text."""
    ticks = (f"(TRY_CAST('0x' || substr({col}, 16, 3) || substr({col}, 10, 4) || substr({col}, 1, 8) AS BIGINT)"
             f" - 122192928000000000)")
    secs = f"(({ticks} - ((({ticks}) % 10000000) + 10000000) % 10000000) // 10000000)"
    return f"CASE WHEN regexp_full_match({col}, {_V1}) THEN make_timestamp({secs} * 1000000) END"


EVENT_TIME_FROM_UUID_SQL = f"""
WITH one AS (SELECT number, any_value(create_time) AS create_time FROM tracking_log GROUP BY number)
SELECT number, create_time, {_key_time('create_time')} AS event_time,
  strftime({_key_time('create_time')}, '%Y-%m-%d %H:%M:%S') AS event_text
FROM one
"""

INVALID_CREATE_TIME_ROWS_SQL = f"""
WITH one AS (SELECT number, any_value(create_time) AS create_time FROM tracking_log GROUP BY number),
r AS (
  SELECT number, create_time,
    CASE WHEN create_time IS NULL THEN 'null'
         WHEN NOT regexp_full_match(create_time, {_SHAPE}) THEN 'malformed'
         WHEN NOT regexp_full_match(create_time, {_V1}) THEN 'wrong_version' END AS reason
  FROM one
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

_CONTENT = ", ".join(c for c in RAW_NAMES if c != "create_time")

RAW_KEY_CONFLICTS_SQL = f"""
SELECT create_time, count(*) AS rows, count(DISTINCT ({_CONTENT})) AS versions, max(number) AS max_number
FROM tracking_log WHERE create_time IS NOT NULL
GROUP BY create_time HAVING count(DISTINCT ({_CONTENT})) > 1
"""

EVENT_TYPE_PROFILE_SQL = """
SELECT custom_track, count(*) AS rows,
  coalesce(custom_track IN ('click', 'conversion', 'qualified', 'unqualified'), false) AS counted,
  coalesce(custom_track NOT IN ('click', 'conversion', 'qualified', 'unqualified')
    AND regexp_replace(lower(custom_track), '^\\s+|\\s+$', '', 'g') IN ('click', 'conversion', 'qualified', 'unqualified'),
    false) AS near_funnel
FROM tracking_store GROUP BY custom_track
"""


def _profile_row(name: str, kind: str) -> str:
    nan = (f"count(*) FILTER (WHERE lower(CAST({name} AS VARCHAR)) = 'nan')" if kind == "double"
           else "CAST(NULL AS BIGINT)")
    empty = ("CAST(NULL AS BIGINT)" if kind == "double"
             else f"count(*) FILTER (WHERE regexp_full_match({name}, '\\s*'))")
    return (f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {name} IS NULL) AS null_count, "
            f"{nan} AS nan_count, {empty} AS empty_count FROM tracking_store")


NULL_FIELD_PROFILE_SQL = "\nUNION ALL\n".join(_profile_row(n, t.typeName()) for n, t in RAW_COLUMNS)

CLIENT_CLOCK_SKEW_SQL = f"""
WITH k AS (
  SELECT {_key_time('create_time')} AS event_time,
    CASE WHEN regexp_full_match(ts, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
         THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END AS client
  FROM tracking_store WHERE regexp_full_match(create_time, {_V1})
),
s AS (SELECT CAST(event_time AS DATE) AS dates, client,
        abs(epoch(client) - epoch(event_time))::BIGINT AS skew FROM k)
SELECT dates, count(*) AS rows, count(client) AS usable, count(*) FILTER (WHERE skew > 60) AS skewed,
  max(skew) AS max_abs_skew
FROM s GROUP BY dates
"""

_KIND = ("CASE WHEN json_type(j, '$.{f}') IS NULL THEN 'absent' WHEN json_type(j, '$.{f}') = 'NULL' THEN 'null' "
         "WHEN json_type(j, '$.{f}') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT') THEN 'number' "
         "WHEN json_type(j, '$.{f}') = 'VARCHAR' THEN 'string' ELSE 'other' END")

_WIRE_FIELDS = ["ts", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id"]
_TEXT = ("ts", "custom_track")

MALFORMED_WIRE_MESSAGES_SQL = f"""
WITH t AS (SELECT "partition", "offset", value, decode(value, 'replace') AS t FROM topic_messages),
v AS (SELECT *, CASE WHEN json_valid(t) THEN t END AS vt FROM t),
o AS (SELECT *, CASE WHEN json_type(vt) = 'OBJECT' THEN vt END AS j FROM v),
k AS (SELECT "partition", "offset", value, j,
  {", ".join(_KIND.format(f=f) + f" AS k_{f}" for f in _WIRE_FIELDS)},
  CASE WHEN json_type(j, '$.ts') = 'VARCHAR' THEN json_extract_string(j, '$.ts') END AS ts_text
  FROM o),
r AS (SELECT "partition", "offset",
  CASE WHEN value IS NULL THEN 'null_value'
       WHEN j IS NULL THEN 'not_json'
       WHEN {" OR ".join(f"k_{f} = 'absent'" for f in _WIRE_FIELDS)} THEN 'missing_field'
       WHEN {" OR ".join(f"k_{f} NOT IN ('string', 'null')" if f in _TEXT else f"k_{f} NOT IN ('number', 'null')"
                          for f in _WIRE_FIELDS)} THEN 'wrong_type'
       WHEN ts_text IS NOT NULL AND NOT coalesce(regexp_full_match(ts_text, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
            AND try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'bad_ts' END AS reason
  FROM k)
SELECT * FROM r WHERE reason IS NOT NULL
"""

DUPLICATE_WIRE_PAYLOADS_SQL = """
SELECT value, count(*) AS copies, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
  count(DISTINCT "partition") AS partitions
FROM topic_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""

LATE_EVENT_AUDIT_SQL = "WITH " + wire_events_cte() + """,
filled AS (
  SELECT "partition", "offset", "timestamp", ts, CASE WHEN lower(CAST(job_id AS VARCHAR)) = 'nan' THEN 0 ELSE job_id END
    AS job_id, custom_track
  FROM wire_events
  WHERE job_id IS NOT NULL AND ts IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
),
seen AS (
  SELECT *, max(ts) OVER (ORDER BY "timestamp", "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
  FROM filled
)
SELECT "partition", "offset", "timestamp", ts, job_id, custom_track, seen_max,
  CAST(epoch(seen_max) - epoch(ts) AS BIGINT) AS lag_seconds
FROM seen WHERE epoch(seen_max) - epoch(ts) > 180
"""

_PAYLOAD = ", ".join(RAW_NAMES)

RAW_TABLE_UPSERT_SQL = f"""
WITH accepted AS (
  SELECT * REPLACE (lower(create_time) AS create_time) FROM tracking_log
  WHERE regexp_full_match(create_time, {_V1})
),
newest AS (
  SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY create_time ORDER BY number DESC) = 1
)
SELECT {_PAYLOAD} FROM tracking_store WHERE create_time NOT IN (SELECT create_time FROM newest)
UNION ALL
SELECT {_PAYLOAD} FROM newest
"""
