"""Running a text function over a column of documents, Arrow batch by Arrow batch.

``map_texts`` is the one place where document texts enter Python. It carries
the caller's columns through untouched inside a struct, so extra columns, and
extra columns named like a result, never get in the way.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from jobpulse.config import run_folder

#: Documents handed to Python at a time: long texts make batches of a few MB, not hundreds.
ROWS_PER_BATCH = 512

#: Folder that holds the package; a local session's workers import it from there, a cluster's from where it is installed.
PACKAGE_FOLDER = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TextFunction = Callable[..., dict[str, object]]


def words_of(text: str) -> list[str]:
    """The text's runs of anything but ASCII white space (tab to carriage return, and the space)."""
    words = text.split()
    if not text.isascii() or any(x in text for x in "\x1c\x1d\x1e\x1f"):  # str.split() also cuts at these, and at wider spaces
        return [w.decode() for w in text.encode().split()]
    return words


def prepare_workers(spark: SparkSession) -> None:
    """Batches small enough for documents of a hundred thousand characters, and a path on which workers find this package."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    environment = spark.sparkContext.environment
    if PACKAGE_FOLDER not in environment.get("PYTHONPATH", "").split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [environment.get("PYTHONPATH"), PACKAGE_FOLDER]))


def map_texts(docs: DataFrame, make: Callable[[], TextFunction], schema: str,
              text: str = "text", keep: list[str] | None = None, beside: str | None = None) -> DataFrame:
    """One row per document: its kept columns, then what the text function gives.

    ``make`` runs once in each task and returns the function; that gets a list of
    texts (NULL as an empty string) and returns a list or array for each column of
    ``schema``. ``keep=None`` keeps the whole row as one struct named ``document``.
    ``beside`` names a column whose values the function gets as a second list.
    An empty table gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    added = T.StructType.fromDDL(schema)
    row = F.struct(*[F.col(f"`{c}`") for c in (keep or docs.columns)])
    source = docs.select(row.alias("document"), F.col(f"`{text}`").cast("string").alias("text"), *([F.col(f"`{beside}`").alias("beside")] if beside else []))
    out = T.StructType([source.schema["document"], *added.fields])
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            made = compute(texts, batch.column(2).to_pylist()) if beside else compute(texts)
            columns = [pa.array(made[f.name], type=f.type) for f in arrow]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["document", *arrow.names])

    result = source.mapInArrow(run, out)
    return result.select("document.*", *added.names) if keep else result


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write rows once to the cluster's shared folder and read them back.

    Cuts the lineage without relying on any executor staying alive, and keeps a
    costly pass over the texts from running once for each of its readers.
    """
    spark = frame.sparkSession
    folder = run_folder(spark, name)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
