"""Parsing and flattening of the public station registry's JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    greatest,
    isnotnull,
    json_array_length,
    lit,
    nullifzero,
    schema_of_variant,
    transform,
    when,
    zeroifnull,
)

from ampyard.operators.joins import lookup_join
from ampyard.session import materialize

# Defaults for missing document fields, and the tags that identify registry stations.
ID_PREFIX = "OCM-"
NAME_SUFFIX = "-station"
DEFAULT_OPERATOR = "Unknown Operator"
DEFAULT_CONNECTOR = "Type 2"
DEFAULT_POWER_KW = 22.0
SOURCE = "registry_api"

# Titles are read as variants because a string field would silently coerce a number or an object to text.
DOCUMENT_SCHEMA = """
    ID bigint,
    AddressInfo struct<Title: variant, Latitude: double, Longitude: double>,
    OperatorInfo struct<Title: variant>,
    Connections array<struct<PowerKW: double, ConnectionType: struct<Title: variant>>>,
    _malformed string
"""
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _is_string_or_null(title: Column) -> Column:
    return title.isNull() | schema_of_variant(title).isin("STRING", "VOID")


def _rejection_reason(document: Column) -> Column:
    # `from_json` ignores trailing content after the first value; wrapping the body in an array detects it.
    is_single_value = json_array_length(
        concat(lit("["), "body", lit(",0]"))
    ).eqNullSafe(2)
    has_valid_connection_titles = forall(
        document["Connections"]["ConnectionType"]["Title"], _is_string_or_null
    )
    is_well_formed = (
        is_single_value
        & document["_malformed"].isNull()
        & _is_string_or_null(document["AddressInfo"]["Title"])
        & _is_string_or_null(document["OperatorInfo"]["Title"])
        & coalesce(has_valid_connection_titles, lit(True))
    )
    return (
        when(col("body").isNull(), "no_body")
        .when(~is_well_formed, "malformed")
        .when(document["ID"].isNull(), "no_id")
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each JSON body once and materialize the extracted fields, with any rejection reason in `problem`.

    Bodies can be very large, so `body` is retained only for rejected documents.
    """
    document = col("document")
    address = document["AddressInfo"]
    connections = document["Connections"]
    parsed = documents.withColumn(
        "document", from_json("body", DOCUMENT_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    flattened = parsed.withColumn("problem", _rejection_reason(document)).withColumns(
        {
            "body": when(isnotnull("problem"), col("body")),
            "id": document["ID"].cast("string"),
            "title": address["Title"].cast("string"),
            "operator": document["OperatorInfo"]["Title"].cast("string"),
            "stated_latitude": address["Latitude"],
            "stated_longitude": address["Longitude"],
            "connections": array_size(connections),
            "first_type": get(connections, 0)["ConnectionType"]["Title"].cast("string"),
            "top_power": array_max(transform(connections["PowerKW"], zeroifnull)),
        }
    )
    return materialize(flattened.drop("document"))


def unusable_documents(parsed: DataFrame) -> DataFrame:
    """Return the rejected documents in their raw form, with the rejection reason in `problem`."""
    return parsed.dropna(subset="problem").select(
        "record_id", "city_key", "fetched_at", "body", "problem"
    )


def extract_stations(parsed: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one flat station row per valid document. Missing coordinates default to the city centre."""
    valid_documents = parsed.filter("problem is null")
    city_centres = cities.select("city_key", "latitude", "longitude")
    return lookup_join(
        valid_documents, city_centres, ["city_key"], spread_by="record_id"
    ).select(
        "record_id",
        concat(lit(ID_PREFIX), "id").alias("station_id"),
        coalesce("title", concat("city_key", lit(NAME_SUFFIX))).alias("station_name"),
        "city_key",
        coalesce("operator", lit(DEFAULT_OPERATOR)).alias("operator"),
        coalesce("stated_latitude", "latitude").alias("latitude"),
        coalesce("stated_longitude", "longitude").alias("longitude"),
        greatest("connections", lit(1)).alias("num_connectors"),
        coalesce("first_type", lit(DEFAULT_CONNECTOR)).alias("connector_type"),
        coalesce(nullifzero("top_power"), lit(DEFAULT_POWER_KW)).alias("power_kw"),
        lit(SOURCE).alias("source"),
        "fetched_at",
    )
