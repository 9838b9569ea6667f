"""Loading the job and raw tables again: complete tables stay, leftovers of failed loads are replaced."""

import pytest
from pyspark.sql import functions as F

from jobpulse.plans import loading
from jobpulse.sinks import raw_table, snapshots
from jobpulse.sinks.job_table import load_if_absent, read_job_table
from jobpulse.sources import tables


def rows_of(frame):
    return sorted(map(str, frame.collect()))


def test_a_complete_job_table_is_never_touched(spark, sf0001, tmp_path):
    jobs, place = tables.job_listing(spark, sf0001), f"{tmp_path}/job"
    load_if_absent(jobs.limit(5), place)
    first = rows_of(read_job_table(spark, place))
    load_if_absent(jobs, place)
    assert len(first) == 5 and rows_of(read_job_table(spark, place)) == first


def test_a_plain_job_table_needs_no_success_mark(spark, sf0001, tmp_path):
    jobs, place = tables.job_listing(spark, sf0001), tmp_path / "job"
    jobs.limit(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(str(place))
    assert not (place / "_SUCCESS").exists()
    for _ in range(2):
        assert loading.load_job_dimension(spark, sf0001, str(place)).count() == 5


@pytest.mark.parametrize("leftover", ["unfinished write", "load without a manifest"])
def test_half_written_tables_are_replaced(spark, sf0001, tmp_path, leftover):
    jobs, events = tables.job_listing(spark, sf0001), tables.raw_events(spark, sf0001)
    for name, rows, fill, read in (("job", jobs, load_if_absent, read_job_table), ("raw", events, raw_table.fill_if_absent, raw_table.read_raw_table)):
        place = tmp_path / name
        if leftover == "unfinished write":
            rows.limit(3).write.parquet(str(place))
            (place / "_temporary").mkdir()
        else:
            rows.limit(3).write.parquet(str(place / snapshots.new_load()))
        for _ in range(2):
            fill(rows, str(place))
            assert read(spark, str(place)).count() == rows.count()


def test_a_plain_raw_table_is_loaded_into_once(spark, sf0001, tmp_path):
    events, place = tables.raw_events(spark, sf0001), f"{tmp_path}/raw/tracking"
    raw_table.by_date(events).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(place)
    load = lambda: loading.load_raw_table(spark, events, tables.export_rows(spark, sf0001), ["number"], ["number"], f"{tmp_path}/raw")
    first, expected = rows_of(load()), rows_of(loading.raw_table_upsert(spark, sf0001))
    assert first == expected and rows_of(load()) == expected


def test_readers_keep_the_table_that_they_began_with(spark, sf0001, tmp_path):
    events, place = tables.raw_events(spark, sf0001), f"{tmp_path}/tracking"
    raw_table.fill_if_absent(events, place)
    before = raw_table.read_raw_table(spark, place)
    row = events.limit(1).withColumn("bid", F.lit(123.5))
    raw_table.load_rows(row, place)
    assert before.where("bid = 123.5").isEmpty() and before.count() == events.count()
    now = raw_table.read_raw_table(spark, place)
    assert now.where("bid = 123.5").count() == 1 and now.count() == events.count()


def test_a_load_that_fails_before_the_switch_changes_nothing(spark, sf0001, tmp_path, monkeypatch):
    events, place = tables.raw_events(spark, sf0001), f"{tmp_path}/tracking"
    raw_table.fill_if_absent(events, place)
    before = rows_of(raw_table.read_raw_table(spark, place))
    monkeypatch.setattr(raw_table, "switch", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        raw_table.load_rows(events.limit(1).withColumn("bid", F.lit(123.5)), place)
    assert rows_of(raw_table.read_raw_table(spark, place)) == before
