"""Export parsing, quarantine, upsert, publishing and the job-table load."""

import csv
import math
import re

import pytest
from pyspark.sql import functions as F

from jobpulse.functions.event_time import V1_UUID
from jobpulse.operators import cleaning
from jobpulse.plans import loading
from jobpulse.plans import quality_sql
from jobpulse.schemas import EXPORT_COLUMNS, RAW_NAMES
from jobpulse.sinks.raw_table import fill_if_absent
from jobpulse.sources import tables
from tests.oracle import assert_same_rows

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity")


def brute_force_rows(lines):
    """Parse export lines with Python's csv module: the expected typed rows."""
    out = {}
    for file_name, line_no, line in lines:
        if line_no == 1 or line == "":
            continue
        fields = next(csv.reader([line]))
        fields = (fields + [None] * 30)[:30]
        row = []
        for (name, kind), text in zip(EXPORT_COLUMNS, fields):
            if text is None or text == "":
                row.append(None)
            elif kind.typeName() == "integer":
                row.append(int(text) if re.fullmatch(r"[+-]?\d+", text) and -2**31 <= int(text) < 2**31 else None)
            elif kind.typeName() == "double":
                row.append(float(text) if NUMBER.fullmatch(text) else None)
            else:
                row.append(text)
        out[(file_name, line_no)] = row
    return out


def brute_force_reasons(lines):
    out = {}
    numeric = {n for n, k in EXPORT_COLUMNS if k.typeName() in ("integer", "double")}
    for line_id, file_name, line_no, line in lines:
        if line_no == 1 or line == "":
            continue
        fields = next(csv.reader([line]))
        if len(fields) != 30:
            out[line_id] = "field_count"
            continue
        for (name, _), text in zip(EXPORT_COLUMNS, fields):
            if name in numeric and text != "":
                ok = (re.fullmatch(r"[+-]?\d+", text) and -2**31 <= int(text) < 2**31) if name == "number" \
                    else NUMBER.fullmatch(text)
                if not ok:
                    out[line_id] = "bad_number"
                    break
    return out


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("tables_name", ["sf001", "odd"])
def test_csv_scan_matches_brute_force(spark, request, tables_name):
    base = request.getfixturevalue(tables_name)
    lines = tables.export_lines(spark, base).select("file_name", "line_no", "line").collect()
    expected = brute_force_rows(lines)
    got = {(r["file_name"], r["line_no"]): [r[n] for n, _ in EXPORT_COLUMNS]
           for r in loading.csv_scan_typed(spark, base).collect()}
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert all(_same(a, b) for a, b in zip(got[key], row)), key


@pytest.mark.parametrize("tables_name", ["sf001", "odd"])
def test_bad_lines_match_brute_force(spark, request, tables_name):
    base = request.getfixturevalue(tables_name)
    lines = tables.export_lines(spark, base).select("line_id", "file_name", "line_no", "line").collect()
    got = {r["line_id"]: r["reason"] for r in loading.csv_bad_lines(spark, base).collect()}
    assert got == brute_force_reasons(lines)
    assert set(got.values()) <= {"field_count", "bad_number"}


def test_field_count_on_made_up_lines(spark):
    from jobpulse.functions.csv_text import field_count

    # made-up lines covering quoting edge cases
    samples = ['a,b,c', '"a,b",c', '"a""b",c', 'ab"c,d"e', '', ',', '"unclosed,x', 'x,"y"', '"",""']
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    got = [r[0] for r in df.select(field_count(F.col("line"))).collect()]
    expected = [len(next(csv.reader([s]))) if s else 1 for s in samples]
    expected[samples.index('"unclosed,x')] = 1
    assert got == expected


@pytest.mark.parametrize("tables_name", ["sf001", "odd"])
def test_raw_table_upsert_matches_statement(spark, request, tables_name):
    base = request.getfixturevalue(tables_name)
    assert_same_rows(loading.raw_table_upsert(spark, base), base, quality_sql.RAW_TABLE_UPSERT_SQL)


def test_upsert_twice_changes_nothing(spark, odd):
    store = tables.raw_events(spark, odd)
    export = tables.export_rows(spark, odd)
    once, _ = loading.merge_export(store, export, ["number"])
    twice, _ = loading.merge_export(once, export, ["number"])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_ingest_equals_merge_of_parsed_lines(spark, odd):
    ingested = loading.ingest_tracking_csv(spark, odd)
    store = tables.raw_events(spark, odd)
    keys = ingested.select("create_time")
    assert keys.count() == keys.distinct().count()
    parsed = loading.csv_scan_typed(spark, odd)
    v1 = parsed.where(F.col("create_time").rlike(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"))
    loaded_keys = v1.select(F.lower("create_time").alias("create_time")).distinct()
    untouched = store.join(loaded_keys, "create_time", "left_anti")
    assert ingested.count() == untouched.count() + loaded_keys.count()
    # reloading the same files on the new table changes nothing
    again, _ = loading.merge_export(ingested, parsed, ["file_name", "line_no"])
    assert again.exceptAll(ingested).count() == 0 and ingested.exceptAll(again).count() == 0


def test_load_replaces_only_the_dates_it_touches(spark, odd, tmp_path):
    store, target = tables.raw_events(spark, odd), str(tmp_path / "raw")
    # made-up export: a new version of one stored event, twice, and a key that is no UUID
    event = store.where(F.col("create_time").rlike(V1_UUID)).orderBy("create_time").limit(1)
    export = event.select(F.explode(F.array(F.lit(1), F.lit(2))).alias("number"), "*").withColumn("bid", F.col("number") + F.lit(0.5))
    export = export.unionByName(export.withColumn("create_time", F.lit("no-key")))

    def load():
        loaded = loading.load_raw_table(spark, store, export, ["number"], ["number"], target)
        return {str(x) for x in (tmp_path / "raw" / "tracking").rglob("*.parquet")}, loaded

    fill_if_absent(store, f"{target}/tracking")
    first = {str(x) for x in (tmp_path / "raw" / "tracking").rglob("*.parquet")}
    second, loaded = load()
    assert len({x.rsplit("/", 2)[1] for x in first ^ second}) == 1 and first & second
    key = event.first()["create_time"]
    assert [r["bid"] for r in loaded.where(F.col("create_time") == key).collect()] == [2.5]
    assert loaded.count() == store.count() - store.where(F.col("create_time") == key).count() + 1
    before = loaded.collect()
    third, again = load()
    assert len({x.rsplit("/", 2)[1] for x in second ^ third}) == 1
    assert sorted(map(str, again.collect())) == sorted(map(str, before))
    assert spark.read.parquet(f"{target}/quarantine").count() == 2


def test_publish_round_trips_through_the_parser(spark, odd):
    store = tables.raw_events(spark, odd)
    messages = loading.publish_tracking_events(spark, odd)
    assert messages.where(F.col("key").isNotNull()).count() == 0
    assert messages.count() == store.count()
    parsed = cleaning.parse_wire_events(messages.select(
        F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"), "value"))
    back = parsed.select("ts", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id")
    from jobpulse.functions.event_time import uuid_event_time
    sent = store.select(uuid_event_time(F.col("create_time")).alias("ts"),
                        "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id")
    assert back.exceptAll(sent).count() == 0 and sent.exceptAll(back).count() == 0


def test_daily_load_publishes_the_loaded_table(spark, odd):
    messages = loading.daily_tracking_load(spark, odd)
    assert messages.count() == loading.ingest_tracking_csv(spark, odd).count()


def test_failed_load_publishes_nothing(spark, odd, tmp_path):
    tables.raw_events(spark, odd).limit(5).write.parquet(str(tmp_path / "tracking_store.parquet"))
    spark.range(3).write.parquet(str(tmp_path / "tracking_csv.parquet"))  # not an export
    with pytest.raises(Exception):
        loading.load_and_publish(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out" / "topic").exists()


def test_job_table_written_only_when_absent(spark, odd, tmp_path):
    location = str(tmp_path / "job")
    first = loading.load_job_dimension(spark, odd, location)
    n = first.count()
    assert n == tables.job_listing(spark, odd).count()
    spark.range(3).select(F.col("id"), F.lit(1).alias("company_id"), F.lit("x").alias("title"),
                          F.lit("y").alias("city"), F.lit(1.0).alias("salary_min"), F.lit(2.0).alias("salary_max"),
                          F.current_timestamp().alias("posted_at")).write.mode("ignore").parquet(location)
    assert loading.load_job_dimension(spark, odd, location).count() == n


def test_raw_names_cover_the_export():
    assert [n for n, _ in EXPORT_COLUMNS][1:] == RAW_NAMES


def test_job_file_read_with_inferred_types(spark, odd, tmp_path):
    from jobpulse.sources.jobs import read_job_file

    path = str(tmp_path / "job.csv")
    tables.job_listing(spark, odd).select("id", "company_id", "title").coalesce(1).write.option(
        "header", "true").csv(path)
    jobs = read_job_file(spark, path)
    assert dict(jobs.dtypes)["id"] in ("int", "bigint")
    assert jobs.count() == tables.job_listing(spark, odd).count()


def test_export_files_read_like_export_lines(spark, odd, tmp_path):
    from jobpulse.sources.exports import read_export_files

    lines = tables.export_lines(spark, odd).orderBy("file_name", "line_no").collect()
    folder = tmp_path / "exports"
    folder.mkdir()
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append(r["line"])
    for name, content in by_file.items():
        (folder / name).write_text("\n".join(content) + "\n", encoding="utf-8")
    cols = [n for n, _ in EXPORT_COLUMNS]
    from_files = read_export_files(spark, str(folder)).select(cols)
    from_lines = loading.csv_scan_typed(spark, odd).select(cols)
    assert from_files.exceptAll(from_lines).count() == 0
    assert from_lines.exceptAll(from_files).count() == 0


def test_ingest_from_files_matches_ingest_from_lines(spark, odd, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    by_file = {}
    for r in tables.export_lines(spark, odd).orderBy("file_name", "line_no").collect():
        by_file.setdefault(r["file_name"], []).append(r["line"])
    for name, content in by_file.items():
        (folder / name).write_text("\n".join(content) + "\n", encoding="utf-8")
    from_files = loading.ingest_export_files(spark, str(folder), tables.raw_events(spark, odd), str(tmp_path / "raw"))
    from_lines = loading.ingest_tracking_csv(spark, odd)
    assert from_files.exceptAll(from_lines).count() == 0 and from_lines.exceptAll(from_files).count() == 0
