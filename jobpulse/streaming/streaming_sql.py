"""DuckDB SQL that states what the streaming jobs hold once the whole topic arrived in one trigger.

With a 3-minute watermark and append output, a grain row (or window) is final
once the watermark, the greatest kept event time M minus 3 minutes, has
reached it; later rows are still held in state when the bounded run ends.
"""

from jobpulse.plans.funnel_sql import WIRE_EVENTS_CTE, funnel_report_cte

FUNNEL_STREAM_SQL = funnel_report_cte() + """
SELECT * FROM report
WHERE ts <= (SELECT max(ts) FROM clean_events) - INTERVAL 3 MINUTE
"""

STREAM_CLICK_WINDOWS_SQL = "WITH " + WIRE_EVENTS_CTE + """,
w AS (
  SELECT make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS window_start, publisher_id, bid
  FROM clean_events WHERE custom_track = 'click'
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, publisher_id, count(*) AS clicks, sum(bid) AS spend
FROM w GROUP BY window_start, publisher_id
HAVING window_start + INTERVAL 5 MINUTE <= (SELECT max(ts) FROM clean_events) - INTERVAL 3 MINUTE
"""

STREAM_JOB_TOTALS_SQL = "WITH " + WIRE_EVENTS_CTE + """
SELECT job_id,
  count(*) FILTER (WHERE custom_track = 'click') AS clicks,
  sum(bid) FILTER (WHERE custom_track = 'click') AS spend,
  count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
  count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
  count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified,
  max(ts) AS last_ts
FROM clean_events GROUP BY job_id
"""

STREAM_UNKNOWN_JOBS_SQL = "WITH " + WIRE_EVENTS_CTE + """
SELECT "partition", "offset", ts, job_id, custom_track, publisher_id
FROM clean_events WHERE job_id NOT IN (SELECT CAST(id AS DOUBLE) FROM job_listing)
"""

LAND_WIRE_EVENTS_SQL = "WITH " + WIRE_EVENTS_CTE + """
SELECT "partition", "offset", "timestamp", ts, CAST(ts AS DATE) AS dates, job_id, custom_track, bid,
  campaign_id, group_id, publisher_id
FROM wire_events WHERE is_object
"""
