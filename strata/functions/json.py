"""Shredding JSON responses into records, inside the JVM.

A raw row holds one whole response whose records sit in an array under one
top-level key.  ``get_json_object`` extracts that member (null when the body is
not valid JSON) and ``from_json`` parses it against the declared record schema:
fields match by exact name, a value that does not convert becomes null, a number
in a text field gives its text, a ``null`` element is a record of nulls, and an
array holding a non-object gives no records.  Both steps are kept: one
``from_json`` on the whole envelope would drop an object sent in place of the
array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD = "__record"

# A publication stamp written as yyyy-MM-ddTHH:mm:ss.SSS, read as UTC.
STAMP_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"


def member(raw: Column, key: str) -> Column:
    """JSON text of top-level member ``key``; null for invalid JSON or a missing key."""
    return F.get_json_object(raw, f"$.{key}")


def records(raw: Column, key: str, record: T.StructType) -> Column:
    """Typed record array under top-level ``key``."""
    return F.from_json(member(raw, key), T.ArrayType(record))


def elements(raw: Column, key: str) -> Column:
    """The array under ``key`` as one JSON text per element (null for ``null``)."""
    return F.from_json(member(raw, key), T.ArrayType(T.StringType()))


def shred_json(
    df: DataFrame, key: str, record: T.StructType, *, raw_col: str = "raw", keep: Sequence[str] = ("ingest_timestamp",)
) -> DataFrame:
    """One row per array element: the record's fields, then ``keep``."""
    exploded = df.select(F.explode(records(F.col(raw_col), key, record)).alias(RECORD), *keep)
    return exploded.select(*[F.col(f"{RECORD}.{f.name}").alias(f.name) for f in record.fields], *keep)


def is_object(element: Column) -> Column:
    return element.startswith("{")


def has_key(element: Column, name: str) -> Column:
    """True when the JSON object text has member ``name`` (even if its value is null)."""
    return F.coalesce(F.array_contains(F.json_object_keys(element), name), F.lit(False))


def integer_member(element: Column, name: str, dtype: T.DataType = T.LongType()) -> Column:
    """Member ``name`` when it is a JSON integer in range, else null (quoted text gives null)."""
    return F.from_json(element, T.StructType([T.StructField(name, dtype)])).getField(name)


def object_records(
    df: DataFrame, key: str, record: T.StructType, *, raw_col: str = "raw", keep: Sequence[str] = ("ingest_timestamp",)
) -> DataFrame:
    """One row per object element of the array under ``key``, parsed one element
    at a time: scalars and ``null`` elements are skipped without dropping the
    response's other elements."""
    e = df.select(F.explode(elements(F.col(raw_col), key)).alias(RECORD), *keep).where(is_object(F.col(RECORD)))
    parsed = e.select(F.from_json(F.col(RECORD), record).alias(RECORD), *keep)
    return parsed.select(*[F.col(f"{RECORD}.{f.name}").alias(f.name) for f in record.fields], *keep)


def utc_stamp(text: Column) -> Column:
    """A yyyy-MM-ddTHH:mm:ss.SSS text as a UTC timestamp; null for any other form."""
    return F.when(
        text.rlike(STAMP_FORM), F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    )


def canonical(element: Column) -> Column:
    """Canonical JSON of an element: object keys sorted at every level, types kept."""
    return F.to_json(F.try_parse_json(element))


def valid_json(raw: Column) -> Column:
    return F.get_json_object(raw, "$").isNotNull()
