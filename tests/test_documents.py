"""XML shredding against a plain-Python reading of the same documents."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from strata.functions import xml
from strata.schemas import ESTABLISHMENT


def _raw_rows(folder):
    path = os.path.join(folder, "establishment_files.parquet")
    return duckdb.sql(f"SELECT raw, ingest_timestamp, authority_id, file_url FROM '{path}'").fetchall()


def test_only_white_space_and_comments_may_follow_the_root(spark):
    # Made-up documents; those not in ``whole`` are broken on purpose.
    one = "<EstablishmentFeed><EstablishmentCollection><EstablishmentDetail><FHRSID>7</FHRSID></EstablishmentDetail></EstablishmentCollection></EstablishmentFeed>"
    texts = {"ok": one, "comment": f"﻿<?xml version='1.0'?>\n{one}\n<!-- end > --> \n", "text": one + " more", "second": one + one, "cut": one[:-5]}
    end = "</EstablishmentFeed>"
    texts["end in comment"] = one.replace("<FHRSID>", f"<!-- {end} <![CDATA[ --><FHRSID>") + "<!-- done -->"
    texts["end in data"] = one.replace("<FHRSID>", f"<BusinessName><![CDATA[<!-- A {end}]]></BusinessName><FHRSID>")
    texts["end in both, then text"] = texts["end in data"] + f"<!-- {end} --> more"
    texts["only end in comment"] = one.replace(end, f"<!-- {end} -->")
    docs = spark.createDataFrame(list(texts.items()), "ingest_timestamp string, raw string")
    whole = {"ok", "comment", "end in comment", "end in data"}
    assert {r.ingest_timestamp for r in xml.shred_xml(docs, ESTABLISHMENT).collect()} == whole
    assert {r.ingest_timestamp for r in xml.shred_xml_lenient(docs, ESTABLISHMENT).collect()} == whole
    status = {r.ingest_timestamp: r.s.status for r in docs.select("ingest_timestamp", xml.document_status(docs.raw).alias("s")).collect()}
    assert status == {k: "ok" if k in whole else "malformed" for k in texts}
