"""Shredding XML documents into typed records, inside the JVM.

A raw row holds one whole document.  ``from_xml`` parses it against a declared
schema (element names match in any letter case, values are trimmed, entities
decoded, undeclared elements ignored) and ``explode_outer`` turns the record
array into rows.  The parse is nested directly in the generator so it runs once
per document: exploding a projected parse column lets the optimizer infer an
``IsNotNull``/``size`` filter that evaluates the parse again.

Strict typing follows the parser: one record whose number or date fails to
convert nulls the whole document, which then gives no rows.  The lenient path
parses every field as text and converts afterwards, so only the bad fields
become null.  ``document_status`` tells malformed, empty, rejected and good
documents apart from one text parse, for reporting silent loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
RECORD = "__record"
DOCUMENT_PATH = ("EstablishmentCollection", "EstablishmentDetail")

# Parts whose content is no markup, whatever it looks like.
UNREAD = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>"
# A document that ends with its root element: after the first closing tag of the root
# (or a root without content) come only white space, comments and instructions.  The
# parser itself stops at that tag and would take whatever follows for granted.
WHOLE = r"(?s)^[^<]*+(?:<[?!][^>]*+>[^<]*+)*+<([\w:.-]+)(?:[^>]*/>|(?>.*?</\1\s*>))(?:\s++|<!--.*?-->|<\?.*?\?>)*+$"

# A calendar date written as yyyy-MM-dd.
DATE_FORM = r"^\d{4}-\d{2}-\d{2}$"


def document_schema(record: T.StructType, path: Sequence[str] = DOCUMENT_PATH, corrupt: bool = False) -> T.StructType:
    """Schema of a whole document: ``path[0]`` holding an array of ``path[-1]`` records."""
    inner: T.DataType = T.ArrayType(record)
    for name in reversed(path[1:]):
        inner = T.StructType([T.StructField(name, inner)])
    out = T.StructType([T.StructField(path[0], inner)])
    if corrupt:
        out = T.StructType(out.fields + [T.StructField(CORRUPT, T.StringType())])
    return out


def as_text(schema: T.StructType) -> T.StructType:
    """The same fields, every leaf read as text."""
    fields = []
    for f in schema.fields:
        dtype = as_text(f.dataType) if isinstance(f.dataType, T.StructType) else T.StringType()
        fields.append(T.StructField(f.name, dtype, True))
    return T.StructType(fields)


def parsed_xml(raw: Column, schema: T.StructType) -> Column:
    """The parsed document, null when something follows its root element."""
    # Few documents have such parts; only those are copied without them for the test.
    read = F.when(raw.contains("<!--") | raw.contains("<![CDATA["), F.regexp_replace(raw, UNREAD, "")).otherwise(raw)
    return F.from_xml(F.when(read.rlike(WHOLE), raw), schema, {"mode": "PERMISSIVE"})


def records(raw: Column, record: T.StructType, path: Sequence[str] = DOCUMENT_PATH, corrupt: bool = False) -> Column:
    """The record array of each document (null when the parse fails)."""
    out = parsed_xml(raw, document_schema(record, path, corrupt))
    for name in path:
        out = out.getField(name)
    return out


def shred_xml(
    df: DataFrame,
    record: T.StructType,
    *,
    raw_col: str = "raw",
    keep: Sequence[str] = ("ingest_timestamp",),
    path: Sequence[str] = DOCUMENT_PATH,
    flatten: Sequence[tuple[str, Sequence[str]]] = (),
    observation=None,
) -> DataFrame:
    """One row per record: the record's fields, then the ``keep`` columns.

    ``flatten`` lifts nested struct fields (parent, children) to top-level
    columns placed where the parent was.  With ``observation`` (a
    ``pyspark.sql.Observation``) the number of documents that gave no rows is
    collected as ``empty_documents``, and the rows as ``rows``, while the rows
    are produced.
    """
    exploded = df.select(F.explode_outer(records(F.col(raw_col), record, path)).alias(RECORD), *keep)
    if observation is not None:
        exploded = exploded.observe(
            observation,
            F.count(F.when(F.col(RECORD).isNull(), 1)).alias("empty_documents"),
            F.count(F.col(RECORD)).alias("rows"),
        )
    rows = exploded.where(F.col(RECORD).isNotNull())
    nested = dict(flatten)
    cols = []
    for f in record.fields:
        if f.name in nested:
            cols += [F.col(f"{RECORD}.{f.name}.{c}").alias(c) for c in nested[f.name]]
        else:
            cols.append(F.col(f"{RECORD}.{f.name}").alias(f.name))
    return rows.select(*cols, *keep)


def whole_number(c: Column) -> Column:
    """The text as a bigint when it is a whole number in range, else null."""
    return F.when(c != "", c.try_cast("bigint"))


def calendar_date(c: Column) -> Column:
    """The text as a date when it is a valid yyyy-MM-dd date, else null."""
    return F.when(c.rlike(DATE_FORM), F.try_to_date(c, "yyyy-MM-dd"))


def convert_text_record(record: T.StructType, typed: T.StructType, prefix: str) -> list[Column]:
    """Columns converting the text fields under ``prefix`` to the types of ``typed``."""
    cols = []
    for f in typed.fields:
        src = F.col(f"{prefix}.{f.name}")
        if isinstance(f.dataType, T.StringType):
            cols.append(src.alias(f.name))
        elif isinstance(f.dataType, T.LongType):
            cols.append(whole_number(src).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(calendar_date(src).alias(f.name))
        else:
            cols.append(F.when(src != "", src.try_cast(f.dataType)).alias(f.name))
    return cols


def shred_xml_lenient(
    df: DataFrame,
    record: T.StructType,
    *,
    raw_col: str = "raw",
    keep: Sequence[str] = ("ingest_timestamp",),
    path: Sequence[str] = DOCUMENT_PATH,
) -> DataFrame:
    """Every record of every well-formed document; fields that fail to convert are null."""
    text = as_text(record)
    exploded = df.select(F.explode(records(F.col(raw_col), text, path)).alias(RECORD), *keep)
    return exploded.select(*convert_text_record(text, record, RECORD), *keep)


def document_status(
    raw: Column,
    *,
    key: str = "FHRSID",
    date: str = "RatingDate",
    path: Sequence[str] = DOCUMENT_PATH,
) -> Column:
    """Struct (elements, status, records) for one document.

    elements: records under the collection, null when the document is not
    well-formed.  status: ``malformed``, ``empty``, ``rejected`` (a key that is
    not a whole number or a non-empty date that is not a valid yyyy-MM-dd date)
    or ``ok``.  records: rows a typed shred gives, ``elements`` when ``ok``.
    """
    probe = T.StructType([T.StructField(key, T.StringType()), T.StructField(date, T.StringType())])
    parsed = parsed_xml(raw, document_schema(probe, path, corrupt=True))
    # Bound to a name, so that the document is parsed once for all that is asked of it.
    return F.get(F.transform(F.array(parsed), lambda p: _status(p, key, date, path)), F.lit(0))


def _status(parsed: Column, key: str, date: str, path: Sequence[str]) -> Column:
    recs = parsed
    for name in path:
        recs = recs.getField(name)
    malformed = parsed.isNull() | parsed.getField(CORRUPT).isNotNull()
    elements = F.when(~malformed, F.coalesce(F.size(recs), F.lit(0)).cast("bigint"))
    bad = F.exists(
        F.coalesce(recs, F.array()),
        lambda r: (F.coalesce(r.getField(key), F.lit("")) != "") & whole_number(r.getField(key)).isNull()
        | (F.coalesce(r.getField(date), F.lit("")) != "") & calendar_date(r.getField(date)).isNull(),
    )
    status = (
        F.when(malformed, "malformed").when(elements == 0, "empty").when(bad, "rejected").otherwise("ok")
    )
    return F.named_struct(
        F.lit("elements"),
        elements,
        F.lit("status"),
        status,
        F.lit("records"),
        F.when(status == "ok", elements).otherwise(F.lit(0).cast("bigint")),
    )
