"""Tables that are switched to new content in one step.

A table is a folder with one subfolder for each load, and numbered manifests. The newest manifest
names the folders that make up the table. A load writes a folder of its own first and then adds a
manifest, so readers see the table as it was before or after, never in between. What a failed load
left behind is in no manifest and is never read. Folders of earlier loads stay, for readers that
still use them; removing them is up to whoever runs the storage.

A folder of plain Parquet files, written by other means, is a complete table too, whether or not
there is a success mark in it, unless a Spark write in it has not ended.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, types as T

from jobpulse.sources.tables import file_status

MANIFESTS = "_manifests"


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, in order; none if there is no such folder."""
    status = file_status(spark, folder)
    if status is None:
        return []
    store = status.getPath().getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(x.getPath().getName() for x in store.listStatus(status.getPath()))


def new_load() -> str:
    """Name of a folder for one load."""
    return f"load-{uuid.uuid4().hex}"


def parts_of(spark: SparkSession, location: str) -> dict[str, str] | None:
    """The parts of the table (a partition's folder name, or ``""``) and the folder below it that holds each; None if there is no table."""
    manifests = [x for x in _names(spark, f"{location}/{MANIFESTS}") if x.isdigit()]
    if manifests:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{location}/{MANIFESTS}/{manifests[-1]}")
        stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
        try:
            return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
    names = _names(spark, location)
    if "_temporary" in names:
        return None
    partitions = {x: x for x in names if "=" in x}
    return partitions or ({"": ""} if any(x.endswith(".parquet") for x in names) else None)


def written_parts(spark: SparkSession, location: str, load: str) -> dict[str, str]:
    """The partitions that a load has written, as ``parts_of`` gives them."""
    return {x: f"{load}/{x}" for x in _names(spark, f"{location}/{load}") if "=" in x}


def switch(spark: SparkSession, location: str, parts: dict[str, str]) -> None:
    """Make these the parts of the table. A load that ended in the meantime makes this one fail."""
    jvm = spark._jvm.org.apache.hadoop.fs
    number = max((int(x) for x in _names(spark, f"{location}/{MANIFESTS}") if x.isdigit()), default=0) + 1
    final, draft = (jvm.Path(f"{location}/{MANIFESTS}/{x}") for x in (f"{number:012d}", f"_{uuid.uuid4().hex}"))
    store = final.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = store.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(parts, sort_keys=True).encode()))
    finally:
        stream.close()
    if store.exists(final) or not store.rename(draft, final):
        raise RuntimeError(f"another load has changed {location}")


def read_parts(spark: SparkSession, location: str, folders: list[str], schema: T.StructType) -> DataFrame:
    """The rows in these folders below the table; partition columns are not among them."""
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*[f"{location}/{x}".rstrip("/") for x in folders])
