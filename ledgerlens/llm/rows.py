"""Shared plumbing: run a per-text function inside Arrow batches, and name shared folders."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.storage import Scratch

BYTES_AT_ONCE = 1 << 20
ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.large_string(),
    "binary": pa.large_binary(),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a source folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use`` reads it inside a loop."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def map_texts(docs: DataFrame, make: Callable[[], Callable], columns: str, at_once: int = BYTES_AT_ONCE) -> DataFrame:
    """Turn rows of ``(doc_id, text)`` into zero or more rows each, batch by batch, without a shuffle.

    ``make()`` runs once per task and returns a function from a list of ids and a list of texts to an
    iterable of tuples that match ``columns``, a list like ``"doc_id long, n long"``. A null text
    arrives as an empty string. Lists hold about ``at_once`` bytes of text, or one longer text. Only ``doc_id`` and ``text`` are read; other columns play no part.
    """
    fields = [c.strip().rsplit(" ", 1) for c in columns.split(",")]
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_texts = make()
        for batch in batches:
            if not batch.num_rows:
                continue
            part_of = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64) // at_once
            starts = np.flatnonzero(np.diff(part_of, prepend=-1)).tolist()
            for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
                part = batch.slice(start, stop - start)
                rows = list(of_texts(part.column(0).to_pylist(), part.column(1).to_pylist()))
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, columns)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    Lineage ends there, so a lost executor costs no recomputation, and later steps see fixed rows. Shuffle
    files of the write go as soon as it is done; nothing reads them again.
    """
    return Scratch(df.sparkSession, job).store(df, "rows")
