"""Declared schemas of the feeds, raw tables and layers.

Field names are the feeds' wire format and are kept exactly, including their
inconsistent spelling (``schemeTypeid`` on scheme types, ``schemeTypeId`` on
ratings).  Every field is nullable; schemas are applied on read, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

START_AT = "__START_AT"
END_AT = "__END_AT"
INGEST_TS = "ingest_timestamp"


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DateType()

# Establishment record as read from the XML documents (bronze columns, in order).
ESTABLISHMENT = _struct(
    ("FHRSID", L),
    ("BusinessName", S),
    ("BusinessType", S),
    ("AddressLine1", S),
    ("AddressLine2", S),
    ("AddressLine3", S),
    ("AddressLine4", S),
    ("PostCode", S),
    ("RatingValue", S),
    ("RatingDate", D),
    ("LocalAuthorityName", S),
    ("SchemeType", S),
)

ESTABLISHMENT_KEY = "FHRSID"
ESTABLISHMENT_COLUMNS = [f.name for f in ESTABLISHMENT.fields]
# The eleven attributes tracked by establishment history, in column order.
ESTABLISHMENT_TRACKED = [c for c in ESTABLISHMENT_COLUMNS if c != ESTABLISHMENT_KEY]

# The wider establishment record: every direct child the documents carry plus the
# nested score and geocode values.  Nested fields are listed with their parent.
ESTABLISHMENT_WIDE_SCORES = ("Scores", ["Hygiene", "Structural", "ConfidenceInManagement"])
ESTABLISHMENT_WIDE_GEOCODE = ("Geocode", ["Longitude", "Latitude"])
ESTABLISHMENT_WIDE = _struct(
    ("FHRSID", L),
    ("LocalAuthorityBusinessID", S),
    ("BusinessName", S),
    ("BusinessType", S),
    ("BusinessTypeID", I),
    ("AddressLine1", S),
    ("AddressLine2", S),
    ("AddressLine3", S),
    ("AddressLine4", S),
    ("PostCode", S),
    ("RatingValue", S),
    ("RatingKey", S),
    ("RatingDate", D),
    ("LocalAuthorityCode", S),
    ("LocalAuthorityName", S),
    ("SchemeType", S),
    ("NewRatingPending", S),
    ("Hygiene", I),
    ("Structural", I),
    ("ConfidenceInManagement", I),
    ("Longitude", T.DoubleType()),
    ("Latitude", T.DoubleType()),
)

COUNTRY = _struct(("id", I), ("name", S), ("nameKey", S), ("code", S))
REGION = _struct(("id", I), ("name", S), ("nameKey", S), ("code", S))
AUTHORITY = _struct(
    ("LocalAuthorityId", I),
    ("LocalAuthorityIdCode", S),
    ("Name", S),
    ("FriendlyName", S),
    ("Url", S),
    ("SchemeUrl", S),
    ("Email", S),
    ("RegionName", S),
    ("FileName", S),
    ("FileNameWelsh", S),
    ("EstablishmentCount", I),
    ("CreationDate", S),
    ("LastPublishedDate", S),
    ("SchemeType", I),
)
BUSINESS_TYPE = _struct(("BusinessTypeId", I), ("BusinessTypeName", S))
RATING = _struct(
    ("ratingId", I),
    ("ratingName", S),
    ("ratingKey", S),
    ("ratingKeyName", S),
    ("schemeTypeId", I),
)
RATING_OPERATOR = _struct(("ratingOperatorId", I), ("ratingOperatorName", S), ("ratingOperatorKey", S))
SORT_OPTION = _struct(("sortOptionId", I), ("sortOptionName", S), ("sortOptionKey", S))
SCHEME_TYPE = _struct(("schemeTypeid", I), ("schemeTypeName", S), ("schemeTypeKey", S))

# Raw layouts.  The endpoint sources give one ``raw`` column; the document source
# adds the manifest fields of the listed file.
RAW_JSON = _struct(("raw", S), (INGEST_TS, T.TimestampType()))
RAW_XML = _struct(
    (INGEST_TS, T.TimestampType()),
    ("authority_id", L),
    ("authority_name", S),
    ("file_url", S),
    ("last_published", T.TimestampType()),
    ("raw", S),
)
ENDPOINT_SOURCE = _struct(("raw", S))
DOCUMENT_SOURCE = _struct(
    ("authority_id", L),
    ("authority_name", S),
    ("file_url", S),
    ("last_published", S),
    ("raw", S),
)


def with_ingest(schema: T.StructType) -> T.StructType:
    """Bronze schema: the record fields followed by the ingest stamp."""
    return T.StructType(list(schema.fields) + [T.StructField(INGEST_TS, T.TimestampType(), True)])


def with_interval(schema: T.StructType) -> T.StructType:
    """History schema: the record fields followed by the validity interval."""
    return T.StructType(
        list(schema.fields)
        + [
            T.StructField(START_AT, T.TimestampType(), True),
            T.StructField(END_AT, T.TimestampType(), True),
        ]
    )
