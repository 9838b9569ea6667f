"""Recruitment-advertising funnel analytics on Spark.

The package turns a job board's tracker events into funnel measures: clicks,
bids and spend, conversions, and qualified and unqualified applications per
job, publisher, campaign, ad group and time, enriched with the company that
owns each job. The same DataFrame transforms run in batch over the raw event
table and under Structured Streaming over the event topic.

Layout:

- ``functions``: column expressions (UUID event time, wire JSON, CSV fields).
- ``sources`` / ``sinks``: reading and writing tables, topics and exports.
- ``operators``: DataFrame -> DataFrame steps (cleaning, funnel aggregation,
  company lookup, upsert, arrival-order scans).
- ``plans``: the batch jobs and reports, each taking table locations.
- ``streaming``: the Structured Streaming jobs.
"""

__all__ = ["config"]
