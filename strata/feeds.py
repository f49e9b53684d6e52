"""Feed specs: one record per entity instead of five parallel lists.

A feed names its endpoint, how its records sit in the payload, their schema and
their key.  Every layer table name derives from the feed name, so adding an
entity means adding one ``Feed``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

from strata import schemas

API_ROOT = "https://api.ratings.food.gov.uk"


@dataclass(frozen=True)
class Feed:
    """One entity of the ratings API.

    name: entity name; tables are ``<name>`` (raw), ``bronze_<name>``,
        ``silver_<name>`` and ``gold_<name>``.
    path: API path of the endpoint; for the XML feed, the manifest endpoint.
    format: ``"json"`` for endpoint responses, ``"xml"`` for manifest-listed documents.
    record_path: top-level array key (JSON) or the element path (XML).
    schema: record schema, key first.
    key: key column of the history.
    """

    name: str
    path: str
    format: str
    record_path: tuple[str, ...]
    schema: T.StructType
    key: str

    @property
    def source_name(self) -> str:
        return f"fhrs_{self.name}"

    @property
    def url(self) -> str:
        return f"{API_ROOT}/{self.path}"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def tracked(self) -> list[str]:
        return [c for c in self.columns if c != self.key]

    def table(self, layer: str) -> str:
        return self.name if layer == "raw" else f"{layer}_{self.name}"


ESTABLISHMENTS = Feed(
    "establishments",
    "Authorities",
    "xml",
    ("EstablishmentCollection", "EstablishmentDetail"),
    schemas.ESTABLISHMENT,
    "FHRSID",
)
COUNTRIES = Feed("countries", "Countries", "json", ("countries",), schemas.COUNTRY, "id")
REGIONS = Feed("regions", "Regions", "json", ("regions",), schemas.REGION, "id")
AUTHORITIES = Feed(
    "authorities", "Authorities", "json", ("authorities",), schemas.AUTHORITY, "LocalAuthorityId"
)
BUSINESS_TYPES = Feed(
    "business_types", "BusinessTypes", "json", ("businessTypes",), schemas.BUSINESS_TYPE, "BusinessTypeId"
)
RATINGS = Feed("ratings", "Ratings", "json", ("ratings",), schemas.RATING, "ratingId")
RATING_OPERATORS = Feed(
    "rating_operators",
    "RatingOperators",
    "json",
    ("ratingOperator",),
    schemas.RATING_OPERATOR,
    "ratingOperatorId",
)
SORT_OPTIONS = Feed(
    "sort_options", "SortOptions", "json", ("sortOptions",), schemas.SORT_OPTION, "sortOptionId"
)
SCHEME_TYPES = Feed(
    "scheme_types", "SchemeTypes", "json", ("schemeTypes",), schemas.SCHEME_TYPE, "schemeTypeid"
)

ALL_FEEDS: tuple[Feed, ...] = (
    ESTABLISHMENTS,
    COUNTRIES,
    REGIONS,
    AUTHORITIES,
    BUSINESS_TYPES,
    RATINGS,
    RATING_OPERATORS,
    SORT_OPTIONS,
    SCHEME_TYPES,
)

# The seven small endpoints.
LOOKUP_FEEDS: tuple[Feed, ...] = (
    COUNTRIES,
    REGIONS,
    BUSINESS_TYPES,
    RATINGS,
    RATING_OPERATORS,
    SORT_OPTIONS,
    SCHEME_TYPES,
)


def by_name(name: str) -> Feed:
    for feed in ALL_FEEDS:
        if feed.name == name:
            return feed
    raise KeyError(name)
