"""Allowing and blocking URLs by rules indexed by their rarest token.

A rule is a host with everything below it and the start of a path, or a pattern
with ``*`` for any run of characters.  Each rule is filed under one literal token
that every URL it fits must hold: of its tokens the one found in the fewest URLs
of the table.  A URL's own tokens fetch the few rules that can fit it, and only
their regular expressions run.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = r"[0-9A-Za-z]+"


@dataclass(frozen=True)
class HostRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def regex(self) -> str:
        return rf"(?:[^/]*\.)?{re.escape(self.host)}{re.escape(self.path)}"

    @property
    def tokens(self) -> list[str]:
        # The path may stop within a token of the URL; the host may not.
        return re.findall(TOKEN, self.host) + re.findall(TOKEN + r"(?![0-9A-Za-z]|$)", self.path)


@dataclass(frozen=True)
class PatternRule:
    """Fits where ``pattern`` occurs in host and path; ``*`` stands for anything."""

    verdict: str
    pattern: str

    @property
    def text(self) -> str:
        return self.pattern

    @property
    def regex(self) -> str:
        return ".*" + ".*".join(map(re.escape, self.pattern.split("*")))

    @property
    def tokens(self) -> list[str]:
        return re.findall(rf"(?<=[^*0-9A-Za-z]){TOKEN}(?=[^*0-9A-Za-z])", self.pattern)


# Pages that carry no prose of their own.
PAGE_PATTERNS = tuple(
    PatternRule("block", p)
    for p in ("/login/", "/signin/", "/register/", "/cart/", "/checkout/", "/search/", "/tag/", "/tags/", "/ads/", "/banner/", "/casino/", "/porn/", ".xxx/", "/wp-admin/", "/cgi-bin/")
)


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z
    lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def token_counts(places: Column, docs: DataFrame, tokens: Sequence[str]) -> dict[str, int]:
    """In how many rows each of ``tokens`` occurs; the rest are not counted."""
    found = F.array_intersect(F.regexp_extract_all(places, F.lit(f"({TOKEN})")), F.array(*map(F.lit, tokens)))
    return dict(docs.select(F.explode(found).alias("t")).groupBy("t").count().collect()) if tokens else {}


def judge_urls(pages: DataFrame, url_col: str, host_rules: Sequence[HostRule], patterns: Sequence[PatternRule] = PAGE_PATTERNS, *, otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    Of the host rules that fit, the longest decides; without one, ``rule`` is null
    and the verdict is that of the longest fitting pattern, else ``otherwise``.
    A null URL, or one without ``://``, has an empty host and path, which no host
    rule fits.  Columns of these names are replaced; repeated rows stay.
    """
    rules = [*host_rules, *patterns]
    place = F.concat("host", "path")
    pages = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    counts = token_counts(place, pages, sorted({t for r in rules for t in r.tokens}))
    index: dict[str | None, list[int]] = {}
    for n, rule in enumerate(rules):
        index.setdefault(min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=None), []).append(n)
    regexes = [rule.regex for rule in rules]
    order = [(isinstance(rule, HostRule), len(rule.text), -n) for n, rule in enumerate(rules)]

    @F.arrow_udf("int")
    def deciding(places: pa.Array) -> pa.Array:
        # Compiled when a URL first fetches the rule.
        fits = cache(lambda n: re.compile(regexes[n], re.DOTALL).match)
        tokens_of = re.compile(TOKEN).findall

        def best(place: str) -> int | None:
            candidates = {n for token in {None, *tokens_of(place)} for n in index.get(token, ())}
            return max((n for n in candidates if fits(n)(place)), key=order.__getitem__, default=None)

        return pa.array([best(p.as_py()) for p in places], pa.int32())

    texts = F.array(*[F.lit(r.text if isinstance(r, HostRule) else None).cast("string") for r in rules])
    verdicts = F.array(*[F.lit(r.verdict) for r in rules])
    judged = pages.withColumn("__n", deciding(place) + 1)
    found = {"rule": F.get(texts, F.col("__n") - 1), "verdict": F.coalesce(F.get(verdicts, F.col("__n") - 1), F.lit(otherwise))}
    return judged.withColumns(found).drop("__n")
