"""A plain-Python reading of establishment documents, for checking the Spark
shredders row for row.  Written from the rules the shredders implement, with
the standard library's XML parser."""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET

FIELDS = [
    "FHRSID", "BusinessName", "BusinessType", "AddressLine1", "AddressLine2", "AddressLine3",
    "AddressLine4", "PostCode", "RatingValue", "RatingDate", "LocalAuthorityName", "SchemeType",
]
NIL = "{http://www.w3.org/2001/XMLSchema-instance}nil"


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1].lower()


def _child(el, name):
    hit = None
    for c in el:
        if _local(c.tag) == name.lower():
            hit = c
    return hit


def _value(el):
    if el is None:
        return None
    if el.get(NIL) == "true":
        return ""
    return (el.text or "").strip()


def _number(s):
    if s is None or s == "":
        return None, True
    if re.fullmatch(r"[+-]?\d+", s) and -(2**63) <= int(s) < 2**63:
        return int(s), True
    return None, False


def _date(s):
    if s is None or s == "":
        return None, True
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        try:
            return dt.date.fromisoformat(s), True
        except ValueError:
            pass
    return None, False


def parse(raw: str):
    """(status, records) with records as dicts of text values; None when malformed."""
    try:
        root = ET.fromstring(raw.lstrip("﻿").encode("utf-8"))
    except ET.ParseError:
        return "malformed", None
    recs = []
    for coll in root:
        if _local(coll.tag) == "establishmentcollection":
            recs = [c for c in coll if _local(c.tag) == "establishmentdetail"]
    return "parsed", [{f: _value(_child(r, f)) for f in FIELDS} for r in recs]


def shred(raw: str, lenient: bool = False):
    """Rows (tuples in field order) a document gives."""
    status, recs = parse(raw)
    if recs is None:
        return []
    out = []
    for r in recs:
        fhrsid, ok1 = _number(r["FHRSID"])
        date, ok2 = _date(r["RatingDate"])
        if not (ok1 and ok2) and not lenient:
            return []
        out.append(tuple(fhrsid if f == "FHRSID" else date if f == "RatingDate" else r[f] for f in FIELDS))
    return out


def status(raw: str):
    state, recs = parse(raw)
    if recs is None:
        return None, "malformed", 0
    if not recs:
        return 0, "empty", 0
    rows = shred(raw)
    return len(recs), ("ok" if rows else "rejected"), len(rows)
