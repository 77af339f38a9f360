"""Column names, declared types and domain defaults of the listing tables."""

from __future__ import annotations

from pyspark.sql import types as T

LISTING_COLUMNS = [
    "listing_id", "city", "district", "area_m2", "bedrooms", "bathrooms",
    "year_built", "distance_km", "price", "property_type", "listed_at",
    "source", "description",
]

LISTINGS_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("area_m2", T.DoubleType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("bathrooms", T.IntegerType()),
    T.StructField("year_built", T.IntegerType()),
    T.StructField("distance_km", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("description", T.StringType()),
])

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("listing_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("area_m2", T.DoubleType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("bathrooms", T.IntegerType()),
    T.StructField("year_built", T.IntegerType()),
    T.StructField("distance_km", T.DoubleType()),
])

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Header text of the listing export CSV files, in the order the required
# columns are reported, mapped to our column names and types.
EXPORT_HEADERS = [
    ("ID", "listing_id", "bigint"),
    ("Cidade", "city", "string"),
    ("Bairro", "district", "string"),
    ("Área (m²)", "area_m2", "double"),
    ("Número de quartos", "bedrooms", "int"),
    ("Número de banheiros", "bathrooms", "int"),
    ("Ano de construção", "year_built", "int"),
    ("Distância do centro", "distance_km", "double"),
    ("Preço", "price", "double"),
]

HEADER_TO_COLUMN = {header: name for header, name, _ in EXPORT_HEADERS}

# Typed columns of a loaded export row, in output order.
EXPORT_ROW_COLUMNS = [
    "listing_id", "city", "district", "area_m2", "bedrooms", "bathrooms",
    "year_built", "distance_km", "price",
]

# Attribute columns carried by a 'listed' event.
EVENT_ATTRIBUTES = [
    "city", "district", "area_m2", "bedrooms", "bathrooms", "year_built",
    "distance_km",
]

# Event kinds of the change feed.
LISTED, PRICE_CHANGED, DELISTED = "listed", "price_changed", "delisted"

# Default thresholds of the ten market reports.
LARGE_AREA_OVER = 100.0
EXPENSIVE_PRICE_OVER = 1_000_000.0
CENTER_KM = 5.0
MID_PRICE_LOW = 500_000.0
MID_PRICE_HIGH = 800_000.0
PREMIUM_PRICE_OVER = 1_200_000.0
BUILT_AFTER = 2015
MIN_BATHROOMS = 3
EXTREMES_K = 5

# Bedroom bands: (inclusive upper bound, label) in order, then the label of
# everything else, which takes five or more bedrooms and unknown counts.
BEDROOM_BANDS = [(2, "1-2"), (4, "3-4")]
BEDROOM_BAND_OTHER = "4+"

# Labels of the center zones and price bands.
NEAR, FAR = "near", "far"
BELOW, WITHIN, ABOVE = "below", "within", "above"
