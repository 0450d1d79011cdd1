"""Tiny hand-built sales tables for edge-case tests.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from ledgerlens.sources.schema import SCHEMAS


def frame(spark, name, rows):
    """A table with the declared schema; ``rows`` are dicts, missing columns are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.0001"))


def ts(*parts) -> datetime:
    return datetime(*parts)
