"""DuckDB SQL that states what the visitor and pacing reports return, used to test them."""

from jobpulse.plans.funnel_sql import STORE_EVENTS_CTE, WIRE_EVENTS_CTE

_E = "WITH " + STORE_EVENTS_CTE

LAST_CLICK_ATTRIBUTION_SQL = _E + """,
clicks AS (SELECT * FROM store_events WHERE custom_track = 'click'),
others AS (SELECT * FROM store_events WHERE custom_track <> 'click'),
credited AS (
  SELECT o.create_time, any_value(o.custom_track) AS custom_track,
    arg_max({'p': c.publisher_id, 'c': c.campaign_id}, (c.ticks, c.create_time)) FILTER (WHERE c.ticks IS NOT NULL) AS click
  FROM others o LEFT JOIN clicks c ON o.uid = c.uid AND o.uid <> '' AND o.job_id = c.job_id AND c.ticks < o.ticks
  GROUP BY o.create_time
),
rows_ AS (
  SELECT publisher_id, campaign_id, bid, 'click' AS kind FROM clicks
  UNION ALL SELECT click.p, click.c, NULL, custom_track FROM credited
),
totals AS (
  SELECT publisher_id, campaign_id, count(*) FILTER (WHERE kind = 'click') AS clicks, coalesce(sum(bid), 0.0) AS spend,
    count(*) FILTER (WHERE kind = 'conversion') AS conversions, count(*) FILTER (WHERE kind = 'qualified') AS qualified,
    count(*) FILTER (WHERE kind = 'unqualified') AS unqualified
  FROM rows_ GROUP BY 1, 2
)
SELECT *, CASE WHEN clicks > 0 AND qualified > 0 THEN spend / qualified END AS cost_per_qualified FROM totals
"""

VISITOR_FUNNEL_PATHS_SQL = _E + """,
gaps AS (
  SELECT uid, create_time, _ticks, CASE WHEN _ticks - lag(_ticks) OVER w > 18000000000 THEN 1 ELSE 0 END AS starts
  FROM store_keyed WHERE uid <> '' WINDOW w AS (PARTITION BY uid ORDER BY _ticks, create_time)
),
sessions AS (SELECT create_time, sum(starts) OVER (PARTITION BY uid ORDER BY _ticks, create_time) AS session FROM gaps),
e AS (SELECT s.*, session FROM store_events s JOIN sessions USING (create_time)),
marked AS (
  SELECT *, custom_track IN ('qualified', 'unqualified') AS applied, EXISTS (
    SELECT 1 FROM e c WHERE c.uid = e.uid AND c.job_id = e.job_id AND c.session = e.session
      AND c.custom_track = 'click' AND c.ticks < e.ticks) AS clicked
  FROM e
)
SELECT uid, job_id, count(*) FILTER (WHERE custom_track = 'click') AS clicks, count(*) FILTER (WHERE applied) AS applications,
  count(*) FILTER (WHERE applied AND clicked) AS applications_after_click,
  count(*) FILTER (WHERE applied AND clicked) > 0 AS click_then_application
FROM marked GROUP BY uid, job_id
"""

VISITOR_SESSIONS_SQL = _E + """,
gaps AS (
  SELECT *, CASE WHEN _ticks - lag(_ticks) OVER w > 18000000000 THEN 1 ELSE 0 END AS starts
  FROM store_keyed WHERE uid <> '' WINDOW w AS (PARTITION BY uid ORDER BY _ticks, create_time)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY uid ORDER BY _ticks, create_time) AS session FROM gaps),
timed AS (
  SELECT n.*, to_timestamp((n._ticks - (n._ticks % 10000000 + 10000000) % 10000000) // 10000000) AS moment, e.custom_track AS kind, e.job_id AS job
  FROM numbered n LEFT JOIN store_events e USING (create_time)
)
SELECT uid, min(moment) AS session_start, max(moment) AS session_end, epoch_us(max(moment)) // 1000000 - epoch_us(min(moment)) // 1000000 AS duration_seconds,
  count(*) AS events, count(DISTINCT job) AS jobs, count(*) FILTER (WHERE kind = 'click') AS clicks,
  count(*) FILTER (WHERE kind = 'conversion') AS conversions, count(*) FILTER (WHERE kind IN ('qualified', 'unqualified')) AS applications,
  arg_min({'x': dl}, (_ticks, create_time)).x AS landing_page, arg_min({'x': rl}, (_ticks, create_time)).x AS referrer,
  nullif(regexp_replace(lower(arg_min({'x': utm_source}, (_ticks, create_time)).x), '^\\s+|\\s+$', '', 'g'), '') AS source
FROM timed GROUP BY uid, session
"""

RELATED_JOBS_SQL = _E + """,
v AS (SELECT DISTINCT job_id, uid FROM store_events WHERE custom_track = 'click' AND job_id <> 0 AND uid <> ''),
n AS (SELECT job_id, count(*) AS n FROM v GROUP BY 1),
pairs AS (SELECT a.job_id, b.job_id AS related_job_id, count(*) AS common_visitors FROM v a JOIN v b ON a.uid = b.uid AND a.job_id <> b.job_id GROUP BY 1, 2),
s AS (SELECT p.*, common_visitors / (a.n + b.n - common_visitors) AS similarity FROM pairs p JOIN n a ON a.job_id = p.job_id JOIN n b ON b.job_id = related_job_id)
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY similarity DESC, common_visitors DESC, related_job_id) AS position,
  related_job_id, common_visitors, similarity
FROM s QUALIFY position <= 10
"""

PUBLISHER_CLICK_BURSTS_SQL = _E + """,
clicks AS (SELECT *, epoch_us(ts) // 1000000 AS second FROM store_events WHERE custom_track = 'click'),
known AS (SELECT * FROM clicks WHERE uid <> ''),
starts AS (SELECT DISTINCT publisher_id, job_id, second - k.range AS start FROM known, range(10) k),
bursts AS (
  SELECT s.publisher_id, s.job_id, s.start
  FROM starts s JOIN known k ON k.publisher_id = s.publisher_id AND k.job_id = s.job_id AND k.second BETWEEN s.start AND s.start + 9
  GROUP BY ALL HAVING count(*) >= 3 * count(DISTINCT k.uid)
),
found AS (
  SELECT * FROM known k WHERE EXISTS (SELECT 1 FROM bursts b
    WHERE b.publisher_id = k.publisher_id AND b.job_id = k.job_id AND k.second BETWEEN b.start AND b.start + 9)
)
SELECT publisher_id, t.clicks, count(*) AS burst_clicks, count(*) / t.clicks AS burst_share, sum(bid) AS burst_spend,
  count(DISTINCT uid) AS burst_visitors, count(DISTINCT job_id) AS burst_jobs
FROM found JOIN (SELECT publisher_id, count(*) AS clicks FROM clicks GROUP BY 1) t USING (publisher_id)
GROUP BY publisher_id, t.clicks
"""

_BUDGET = """(
    SELECT CASE WHEN isnan(b.daily_budget) THEN NULL ELSE b.daily_budget END FROM campaign_budget b
    WHERE b.campaign_id = d.campaign_id AND b.valid_from <= d.dates ORDER BY b.valid_from DESC, b.budget_id DESC LIMIT 1)"""

CAMPAIGN_DAILY_PACING_SQL = _E + f""",
d AS (
  SELECT campaign_id, CAST(ts AS DATE) AS dates, count(*) AS clicks, sum(bid) AS spend
  FROM store_events WHERE custom_track = 'click' GROUP BY 1, 2
),
p AS (
  SELECT *, avg(spend) OVER (PARTITION BY campaign_id ORDER BY dates ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS running_avg,
    {_BUDGET} AS daily_budget
  FROM d
)
SELECT campaign_id, dates, clicks, spend, running_avg, spend > running_avg + 0.000001 AS above_average,
  daily_budget, spend > daily_budget + 0.000001 AS over_budget
FROM p
"""

STREAM_BUDGET_ALERTS_SQL = "WITH " + WIRE_EVENTS_CTE + f""",
d AS (SELECT campaign_id, CAST(ts AS DATE) AS dates, sum(bid) AS spend FROM clean_events WHERE custom_track = 'click' GROUP BY 1, 2),
p AS (SELECT campaign_id, dates, {_BUDGET} AS daily_budget, spend FROM d)
SELECT * FROM p WHERE spend > daily_budget + 0.000001
"""
