"""Plan shape: one event scan, one JSON parse, one shuffle for the funnel, one stateful operator when
streaming, filters and column pruning at the raw-table scan, and no Python evaluation anywhere."""

import io
from contextlib import redirect_stdout

from jobpulse.plans import funnel_jobs, reports
from jobpulse.sources import tables
from jobpulse.sources.topic import topic_file
from jobpulse.streaming import funnel_stream as fs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_batch_funnel_parses_once_and_shuffles_once(spark, sf001):
    rows = funnel_jobs.report_from_messages(topic_file(sf001).read(spark), tables.job_listing(spark, sf001))
    plan = plan_text(rows, "simple")
    assert plan.count("topic_messages.parquet") == 1
    assert plan.count("StructField(job_id,DoubleType,true)") == 1      # the typed parse, once per message
    for line in plan.splitlines():
        if "Filter" in line or "DataFilters" in line:
            assert "from_json" not in line                              # never copied into a filter
    assert plan.count("Exchange hashpartitioning") == 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_streaming_funnel_has_one_stateful_operator(spark, sf001):
    rows = fs.stream_rows(fs.watermarked_events(topic_file(sf001).read_stream(spark)),
                          tables.job_listing(spark, sf001))
    plan = plan_text(rows, "simple")
    assert plan.count("StateStoreSave") == 1
    assert plan.count("EventTimeWatermark") == 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_reports_push_filters_and_prune_columns(spark, sf001):
    plan = plan_text(reports.campaign_metrics(spark, sf001))
    assert "PushedFilters: [IsNotNull(job_id), In(custom_track, [click,conversion,qualified,unqualified])]" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("dl", "ua", "utm_source", "uid"):
        assert f"{unused}:" not in read_schema
