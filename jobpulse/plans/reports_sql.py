"""DuckDB SQL that states what the raw-table reports return, used to test them."""

from jobpulse.plans.funnel_sql import STORE_EVENTS_CTE

_E = "WITH " + STORE_EVENTS_CTE

_OWNER = "owner AS (SELECT CAST(id AS DOUBLE) AS job_id, min(company_id) AS company_id FROM job_listing GROUP BY 1)"

_COUNTS = """
  count(*) FILTER (WHERE custom_track = 'click') AS clicks,
  sum(bid) FILTER (WHERE custom_track = 'click') AS spend,
  count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
  count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
  count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified"""

DAILY_COMPANY_METRICS_SQL = _E + ", " + _OWNER + """
SELECT o.company_id, CAST(e.ts AS DATE) AS dates,
  count(*) FILTER (WHERE custom_track = 'click') AS clicks,
  coalesce(sum(bid) FILTER (WHERE custom_track = 'click'), 0.0) AS spend,
  count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
  count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
  count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified,
  count(DISTINCT e.job_id) AS active_jobs
FROM store_events e LEFT JOIN owner o USING (job_id)
GROUP BY 1, 2
"""

COMPANY_SPEND_RANKING_SQL = _E + ", " + _OWNER + """,
totals AS (
  SELECT o.company_id, sum(e.bid) AS spend, count(*) AS clicks, count(DISTINCT e.job_id) AS jobs
  FROM store_events e JOIN owner o USING (job_id)
  WHERE e.custom_track = 'click' AND o.company_id IS NOT NULL
  GROUP BY 1
)
SELECT company_id, spend, clicks, jobs, CAST(dense_rank() OVER (ORDER BY spend DESC) AS INTEGER) AS spend_rank
FROM totals
"""

COMPANY_JOB_COVERAGE_SQL = _E + """,
pairs AS (SELECT DISTINCT company_id, CAST(id AS DOUBLE) AS job_id FROM job_listing),
active AS (SELECT DISTINCT job_id FROM store_events)
SELECT p.company_id, count(*) AS listed_jobs, count(a.job_id) AS active_jobs, count(a.job_id) / count(*) AS coverage
FROM pairs p LEFT JOIN active a USING (job_id)
GROUP BY 1
"""

PUBLISHER_DAILY_METRICS_SQL = _E + """
SELECT publisher_id, CAST(ts AS DATE) AS dates, """ + _COUNTS + """,
  CASE WHEN count(*) FILTER (WHERE custom_track = 'click') > 0
       THEN count(*) FILTER (WHERE custom_track = 'conversion') / count(*) FILTER (WHERE custom_track = 'click') END
    AS conversion_rate
FROM store_events GROUP BY 1, 2
"""

CAMPAIGN_METRICS_SQL = _E + """,
c AS (SELECT campaign_id, """ + _COUNTS + """ FROM store_events GROUP BY 1)
SELECT campaign_id, clicks, spend, CASE WHEN clicks > 0 THEN spend / clicks END AS avg_bid,
  conversions, qualified, CASE WHEN conversions > 0 THEN spend / conversions END AS cost_per_conversion
FROM c
"""

AD_GROUP_METRICS_SQL = _E + """,
g AS (SELECT campaign_id, group_id, """ + _COUNTS + """ FROM store_events GROUP BY 1, 2)
SELECT campaign_id, group_id, clicks, spend, qualified, unqualified,
  CASE WHEN qualified + unqualified > 0 THEN qualified / (qualified + unqualified) END AS qualified_share
FROM g
"""

UTM_SOURCE_METRICS_SQL = _E + """,
s AS (SELECT *, nullif(regexp_replace(lower(utm_source), '^\\s+|\\s+$', '', 'g'), '') AS source FROM store_events)
SELECT source, clicks, spend, conversions, qualified, unqualified
FROM (SELECT source, """ + _COUNTS + """ FROM s GROUP BY 1)
"""

CAMPAIGN_PUBLISHER_CUBE_SQL = _E + """
SELECT campaign_id, publisher_id,
  count(*) FILTER (WHERE custom_track = 'click') AS clicks,
  sum(bid) FILTER (WHERE custom_track = 'click') AS spend,
  count(*) FILTER (WHERE custom_track = 'conversion') AS conversions
FROM store_events GROUP BY CUBE (campaign_id, publisher_id)
"""

BID_STATISTICS_SQL = _E + """
SELECT publisher_id, count(*) AS clicks, count(*) FILTER (WHERE free_bid) AS zero_bid_clicks,
  min(bid) AS min_bid, max(bid) AS max_bid, avg(bid) AS avg_bid, stddev_samp(bid) AS stddev_bid
FROM store_events WHERE custom_track = 'click' GROUP BY 1
"""

ZERO_BID_CLICKS_SQL = _E + """
SELECT publisher_id, CAST(ts AS DATE) AS dates, count(*) AS clicks, count(*) FILTER (WHERE free_bid) AS free_clicks,
  count(*) FILTER (WHERE free_bid) / count(*) AS free_share
FROM store_events WHERE custom_track = 'click' GROUP BY 1, 2
"""

PUBLISHER_SHARE_OF_SPEND_SQL = _E + """,
p AS (SELECT CAST(ts AS DATE) AS dates, publisher_id, sum(bid) AS spend
      FROM store_events WHERE custom_track = 'click' GROUP BY 1, 2),
d AS (SELECT dates, sum(spend) AS day_spend FROM p GROUP BY 1)
SELECT p.dates, p.publisher_id, p.spend, d.day_spend, CASE WHEN d.day_spend <> 0 THEN p.spend / d.day_spend END AS share
FROM p JOIN d USING (dates)
"""

JOB_CONVERSION_RATES_SQL = _E + """,
j AS (SELECT job_id, """ + _COUNTS + """ FROM store_events GROUP BY 1)
SELECT job_id, clicks, spend, conversions, qualified, unqualified,
  CASE WHEN clicks > 0 THEN conversions / clicks END AS conversion_rate,
  CASE WHEN qualified + unqualified > 0 THEN qualified / (qualified + unqualified) END AS qualification_rate
FROM j
"""

TOP_JOBS_BY_SPEND_DAILY_SQL = _E + """,
j AS (SELECT CAST(ts AS DATE) AS dates, job_id, sum(bid) AS spend, count(*) AS clicks
      FROM store_events WHERE custom_track = 'click' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dates ORDER BY spend DESC, job_id ASC) AS day_rank FROM j)
SELECT dates, CAST(day_rank AS INTEGER) AS day_rank, job_id, spend, clicks FROM r WHERE day_rank <= 10
"""

JOB_SPEND_RUNNING_TOTAL_SQL = _E + """,
d AS (SELECT job_id, CAST(ts AS DATE) AS dates, count(*) AS daily_clicks, sum(bid) AS daily_spend
      FROM store_events WHERE custom_track = 'click' GROUP BY 1, 2)
SELECT job_id, dates, daily_clicks, daily_spend,
  sum(daily_spend) OVER (PARTITION BY job_id ORDER BY dates ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS cumulative_spend
FROM d
"""

JOB_ACTIVITY_SPAN_SQL = _E + """
SELECT job_id, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts,
  count(DISTINCT CAST(ts AS DATE)) AS active_days,
  CAST(date_diff('day', CAST(min(ts) AS DATE), CAST(max(ts) AS DATE)) + 1 AS INTEGER) AS span_days
FROM store_events GROUP BY 1
"""

CONVERSION_WITHOUT_CLICK_SQL = _E + """,
g AS (SELECT job_id, ts, publisher_id, campaign_id, group_id,
        count(*) FILTER (WHERE custom_track = 'click') AS c, count(*) FILTER (WHERE custom_track <> 'click') AS o
      FROM store_events GROUP BY ALL)
SELECT job_id, count(*) FILTER (WHERE c = 0 AND o > 0) AS orphan_grains,
  coalesce(sum(o) FILTER (WHERE c = 0 AND o > 0), 0) AS orphan_events, count(*) AS grains
FROM g GROUP BY 1 HAVING count(*) FILTER (WHERE c = 0 AND o > 0) > 0
"""

UNKNOWN_JOB_EVENTS_SQL = _E + """
SELECT job_id, count(*) AS events, count(*) FILTER (WHERE custom_track = 'click') AS clicks,
  sum(bid) FILTER (WHERE custom_track = 'click') AS spend, min(ts) AS first_ts, max(ts) AS last_ts
FROM store_events
WHERE job_id NOT IN (SELECT CAST(id AS DOUBLE) FROM job_listing)
GROUP BY 1
"""

JOBS_WITHOUT_EVENTS_SQL = _E + """
SELECT id, count(*) AS listing_rows, max(posted_at) AS posted_at
FROM job_listing
WHERE CAST(id AS DOUBLE) NOT IN (SELECT job_id FROM store_events)
GROUP BY 1
"""

SPEND_BY_HOUR_OF_DAY_SQL = _E + """
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS clicks, sum(bid) AS spend,
  count(DISTINCT CAST(ts AS DATE)) AS days, sum(bid) / count(DISTINCT CAST(ts AS DATE)) AS avg_daily_spend
FROM store_events WHERE custom_track = 'click' GROUP BY 1
"""

DAILY_EVENT_TOTALS_SQL = _E + """
SELECT CAST(ts AS DATE) AS dates, custom_track, count(*) AS events, count(DISTINCT job_id) AS jobs
FROM store_events GROUP BY 1, 2
"""

DUPLICATE_JOB_IDS_SQL = """
SELECT id, count(*) AS listing_rows, count(DISTINCT company_id) AS distinct_companies,
  bool_or(company_id IS NULL) AS has_null_company, count(DISTINCT company_id) >= 2 AS conflicting
FROM job_listing GROUP BY 1 HAVING count(*) >= 2
"""
