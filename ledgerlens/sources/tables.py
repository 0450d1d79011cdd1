"""Binding the sales tables by name, from Parquet files, catalog tables or JDBC."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType, StringType, StructType

from ledgerlens.sources.schema import SCHEMAS, TABLE_NAMES


WIDEST = DecimalType(38, 18)


def conform(df: DataFrame, schema: StructType, strict: bool = True) -> DataFrame:
    """Select the declared columns with their declared types.

    With ``strict`` a non-NULL value that does not fit its type (overflow, bad text, digits that the
    type would round away) stops the job
    through ``raise_error`` instead of silently becoming NULL, whatever the session's ANSI setting.
    """
    cols: list[Column] = []
    for field in schema.fields:
        raw = F.col(field.name)
        if df.schema[field.name].dataType == field.dataType:
            cols.append(raw.alias(field.name))
            continue
        converted = raw.try_cast(field.dataType)
        if strict:
            misfit = converted.isNull()
            if isinstance(df.schema[field.name].dataType, NumericType):
                misfit = misfit | (converted.try_cast(df.schema[field.name].dataType) != raw)
            elif isinstance(df.schema[field.name].dataType, StringType) and isinstance(field.dataType, NumericType):
                # Read with all the digits that a number can have, text must give the same value.
                misfit = misfit | ~converted.cast(WIDEST).eqNullSafe(raw.try_cast(WIDEST))
            converted = F.when(
                raw.isNotNull() & misfit,
                F.raise_error(
                    F.concat(
                        F.lit(f"value does not fit {field.name} {field.dataType.simpleString()}: "),
                        raw.cast("string"),
                    )
                ).cast(field.dataType),
            ).otherwise(converted)
        cols.append(converted.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, source_dir: str, name: str, strict: bool = True) -> DataFrame:
    """Read one table stored as ``<source_dir>/<name>.parquet`` with its declared schema."""
    raw = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
    return conform(raw, SCHEMAS[name], strict=strict)


class SalesTables(Mapping[str, DataFrame]):
    """The sales tables bound by name; tables are read lazily on first use."""

    def __init__(self, spark: SparkSession, source_dir: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, strict: bool = True):
        self.spark = spark
        self.source_dir = source_dir
        self.strict = strict
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS or self.source_dir is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.source_dir, name, self.strict)
        return self._frames[name]

    def __iter__(self):
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)


def load_tables(spark: SparkSession, source: str | Mapping[str, str | DataFrame],
                names: Iterable[str] = TABLE_NAMES, strict: bool = True) -> SalesTables:
    """Bind the sales tables.

    ``source`` is either a folder holding ``<table>.parquet`` files, or a mapping from table name to
    a catalog table name or an already-built DataFrame (for example from :func:`read_jdbc`).
    """
    if isinstance(source, str):
        return SalesTables(spark, source_dir=source, strict=strict)
    frames = {}
    for name in names:
        item = source[name]
        df = spark.table(item) if isinstance(item, str) else item
        frames[name] = conform(df, SCHEMAS[name], strict=strict)
    return SalesTables(spark, frames=frames, strict=strict)
