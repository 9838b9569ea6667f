"""DuckDB SQL that states what the funnel jobs return, used to test them.

NaN is tested through its text form: DuckDB may fold ``isnan`` on a Parquet
column to false from row-group statistics that leave NaN out.

The SQL runs over the project tables registered as views under their names.
The funnel is written in its literal form, four per-type aggregates merged by
full outer joins, so it checks the fused Spark aggregate independently.
"""

def round_half_up_2(expr: str) -> str:
    """SQL rounding a double to 2 places half-up on its shortest decimal text, as Spark's round does."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"


# Topic messages decoded: UTF-8 text, JSON object check, each field typed by its JSON type.
_WIRE_TEXT_CTE = """
wire_text AS (
  SELECT "partition", "offset", "timestamp", decode(value, 'replace') AS t
  FROM {messages}
),"""
WIRE_EVENTS_BODY = """
wire_valid AS (
  SELECT *, CASE WHEN json_valid(t) THEN t END AS vt FROM wire_text
),
wire_obj AS (
  SELECT *, CASE WHEN json_type(vt) = 'OBJECT' THEN vt END AS j,
    coalesce(json_type(vt) = 'OBJECT', false) AS is_object
  FROM wire_valid
),
wire_typed AS (
  SELECT "partition", "offset", "timestamp", is_object,
    CASE WHEN json_type(j, '$.ts') = 'VARCHAR' THEN json_extract_string(j, '$.ts') END AS ts_text,
    CASE WHEN json_type(j, '$.job_id') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
         THEN json_extract(j, '$.job_id')::DOUBLE END AS job_id,
    CASE WHEN json_type(j, '$.custom_track') = 'VARCHAR'
         THEN json_extract_string(j, '$.custom_track') END AS custom_track,
    CASE WHEN json_type(j, '$.bid') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
         THEN json_extract(j, '$.bid')::DOUBLE END AS bid,
    CASE WHEN json_type(j, '$.campaign_id') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
         THEN json_extract(j, '$.campaign_id')::DOUBLE END AS campaign_id,
    CASE WHEN json_type(j, '$.group_id') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
         THEN json_extract(j, '$.group_id')::DOUBLE END AS group_id,
    CASE WHEN json_type(j, '$.publisher_id') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
         THEN json_extract(j, '$.publisher_id')::DOUBLE END AS publisher_id
  FROM wire_obj
),
wire_events AS (
  SELECT "partition", "offset", "timestamp", is_object,
    CASE WHEN regexp_full_match(ts_text, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
         THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') END AS ts,
    job_id, custom_track, bid, campaign_id, group_id, publisher_id
  FROM wire_typed
),
clean_events AS (
  SELECT "partition", "offset", ts,
    CASE WHEN lower(CAST(job_id AS VARCHAR)) = 'nan' THEN 0 ELSE job_id END AS job_id,
    custom_track,
    CASE WHEN custom_track = 'click' THEN coalesce(CASE WHEN lower(CAST(bid AS VARCHAR)) = 'nan' THEN 0 ELSE bid END, 0) ELSE bid END AS bid,
    coalesce(CASE WHEN lower(CAST(campaign_id AS VARCHAR)) = 'nan' THEN 0 ELSE campaign_id END, 0) AS campaign_id,
    coalesce(CASE WHEN lower(CAST(group_id AS VARCHAR)) = 'nan' THEN 0 ELSE group_id END, 0) AS group_id,
    coalesce(CASE WHEN lower(CAST(publisher_id AS VARCHAR)) = 'nan' THEN 0 ELSE publisher_id END, 0) AS publisher_id
  FROM wire_events
  WHERE job_id IS NOT NULL AND ts IS NOT NULL
    AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
)
"""


def wire_events_cte(messages: str = "topic_messages") -> str:
    """CTEs wire_events and clean_events over a relation with the topic's columns."""
    return _WIRE_TEXT_CTE.format(messages=messages) + WIRE_EVENTS_BODY


WIRE_EVENTS_CTE = wire_events_cte()

# Raw-table rows as funnel events: event time from the version-1 UUID key, same filters and fills.
STORE_EVENTS_CTE = """
store_keyed AS (
  SELECT *,
    TRY_CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT)
      - 122192928000000000 AS _ticks
  FROM tracking_store
  WHERE regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
),
store_events AS (
  SELECT
    make_timestamp(((_ticks - ((_ticks % 10000000) + 10000000) % 10000000) // 10000000) * 1000000) AS ts,
    CASE WHEN lower(CAST(job_id AS VARCHAR)) = 'nan' THEN 0 ELSE job_id END AS job_id,
    custom_track,
    CASE WHEN custom_track = 'click' THEN coalesce(CASE WHEN lower(CAST(bid AS VARCHAR)) = 'nan' THEN 0 ELSE bid END, 0) ELSE bid END AS bid,
    coalesce(CASE WHEN lower(CAST(campaign_id AS VARCHAR)) = 'nan' THEN 0 ELSE campaign_id END, 0) AS campaign_id,
    coalesce(CASE WHEN lower(CAST(group_id AS VARCHAR)) = 'nan' THEN 0 ELSE group_id END, 0) AS group_id,
    coalesce(CASE WHEN lower(CAST(publisher_id AS VARCHAR)) = 'nan' THEN 0 ELSE publisher_id END, 0) AS publisher_id,
    (bid IS NULL OR lower(CAST(bid AS VARCHAR)) = 'nan' OR bid = 0) AS free_bid,
    uid, utm_source, create_time, _ticks AS ticks
  FROM store_keyed
  WHERE job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
)
"""


def _join_form(events: str) -> str:
    """Four per-type aggregates over ``events`` merged by full outer joins on the grain."""
    grain = "job_id, ts, publisher_id, campaign_id, group_id"
    return f"""
clicks AS (
  SELECT {grain}, {round_half_up_2('avg(bid)')} AS bid_set, count(*) AS clicks, sum(bid) AS spend_hour
  FROM {events} WHERE custom_track = 'click' GROUP BY {grain}
),
conversions AS (SELECT {grain}, count(*) AS conversions FROM {events} WHERE custom_track = 'conversion' GROUP BY {grain}),
qualified AS (SELECT {grain}, count(*) AS qualified FROM {events} WHERE custom_track = 'qualified' GROUP BY {grain}),
unqualified AS (SELECT {grain}, count(*) AS unqualified FROM {events} WHERE custom_track = 'unqualified' GROUP BY {grain}),
merged AS (
  SELECT * FROM clicks
  FULL OUTER JOIN conversions USING ({grain})
  FULL OUTER JOIN qualified USING ({grain})
  FULL OUTER JOIN unqualified USING ({grain})
)"""


_RESULT_SELECT = """
SELECT m.job_id, m.ts, CAST(m.ts AS DATE) AS dates, hour(m.ts) AS hours, m.publisher_id, j.company_id,
  m.campaign_id, m.group_id, m.bid_set, m.clicks, m.spend_hour, m.conversions AS conversion,
  m.qualified AS qualified_application, m.unqualified AS disqualified_application, 'Cassandra' AS sources
FROM merged m LEFT JOIN job_listing j ON CAST(j.id AS DOUBLE) = m.job_id
"""

FUNNEL_REPORT_SQL = "WITH " + WIRE_EVENTS_CTE + "," + _join_form("clean_events") + _RESULT_SELECT


def funnel_report_cte() -> str:
    """CTEs up to ``report``: the funnel report rows over the topic (``clean_events`` stays visible)."""
    return "WITH " + WIRE_EVENTS_CTE + "," + _join_form("clean_events") + ",\nreport AS (" + _RESULT_SELECT + ")"

BACKFILL_FUNNEL_SQL = "WITH " + STORE_EVENTS_CTE + "," + _join_form("store_events") + _RESULT_SELECT

FUNNEL_METRICS_SQL = "WITH " + WIRE_EVENTS_CTE + "," + _join_form("clean_events") + """
SELECT job_id, ts, CAST(ts AS DATE) AS date, hour(ts) AS hour, publisher_id, campaign_id, group_id,
  bid_set, clicks, spend_hour, conversions, qualified, unqualified
FROM merged
"""

CLEAN_FUNNEL_EVENTS_SQL = "WITH " + WIRE_EVENTS_CTE + """
SELECT "partition", "offset", ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id FROM clean_events
"""

PARSE_WIRE_EVENTS_SQL = "WITH " + WIRE_EVENTS_CTE + """
SELECT "partition", "offset", "timestamp", ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id
FROM wire_events
"""

CLICK_METRICS_SQL = "WITH " + WIRE_EVENTS_CTE + f"""
SELECT job_id, ts, CAST(ts AS DATE) AS date, hour(ts) AS hour, publisher_id, campaign_id, group_id,
  {round_half_up_2('avg(bid)')} AS bid_set, count(*) AS clicks, sum(bid) AS spend_hour
FROM clean_events WHERE custom_track = 'click'
GROUP BY job_id, ts, publisher_id, campaign_id, group_id
"""


def _type_count_sql(kind: str, name: str) -> str:
    return "WITH " + WIRE_EVENTS_CTE + f"""
SELECT job_id, ts, CAST(ts AS DATE) AS date, hour(ts) AS hour, publisher_id, campaign_id, group_id,
  count(*) AS {name}
FROM clean_events WHERE custom_track = '{kind}'
GROUP BY job_id, ts, publisher_id, campaign_id, group_id
"""


CONVERSION_COUNTS_SQL = _type_count_sql("conversion", "conversions")
QUALIFIED_COUNTS_SQL = _type_count_sql("qualified", "qualified")
UNQUALIFIED_COUNTS_SQL = _type_count_sql("unqualified", "unqualified")

_DISTINCT_MESSAGES = """(SELECT value, 0 AS "partition", 0 AS "offset", NULL::TIMESTAMP AS "timestamp"
        FROM (SELECT DISTINCT value FROM topic_messages WHERE value IS NOT NULL))"""
FUNNEL_REPORT_DISTINCT_EVENTS_SQL = ("WITH " + wire_events_cte(_DISTINCT_MESSAGES) + ","
                                     + _join_form("clean_events") + _RESULT_SELECT)

HOURLY_FUNNEL_SQL = "WITH " + STORE_EVENTS_CTE + f""",
hourly AS (
  SELECT job_id, date_trunc('hour', ts) AS hour_start, publisher_id, campaign_id, group_id,
    {round_half_up_2("avg(bid) FILTER (WHERE custom_track = 'click')")} AS bid_set,
    sum(CASE WHEN custom_track = 'click' THEN 1 END) AS clicks,
    sum(CASE WHEN custom_track = 'click' THEN bid END) AS spend_hour,
    sum(CASE WHEN custom_track = 'conversion' THEN 1 END) AS conversion,
    sum(CASE WHEN custom_track = 'qualified' THEN 1 END) AS qualified_application,
    sum(CASE WHEN custom_track = 'unqualified' THEN 1 END) AS disqualified_application
  FROM store_events GROUP BY ALL
),
owner AS (SELECT CAST(id AS DOUBLE) AS job_id, min(company_id) AS company_id FROM job_listing GROUP BY 1)
SELECT h.job_id, h.hour_start, CAST(h.hour_start AS DATE) AS dates, hour(h.hour_start) AS hours, h.publisher_id,
  o.company_id, h.campaign_id, h.group_id, h.bid_set, h.clicks, h.spend_hour, h.conversion,
  h.qualified_application, h.disqualified_application
FROM hourly h LEFT JOIN owner o USING (job_id)
"""
