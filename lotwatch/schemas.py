"""Declared schemas of every input table.  Schemas are never inferred."""

from pyspark.sql import types as T

S = T.StringType()
NTZ = T.TimestampNTZType()


_TYPES = {
    "STRING": T.StringType(), "BIGINT": T.LongType(), "INT": T.IntegerType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(), "DATE": T.DateType(), "DOUBLE": T.DoubleType(),
}


def _struct(spec: str) -> T.StructType:
    """A StructType from ``"name TYPE, ..."`` without needing a running session."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


# The crawl log: one row per sighting of a listing in a crawl.  All fields are the
# raw text the crawler read; the two timestamps are naive local time.
RAW_FIELDS = [
    "ad_id", "url", "model", "trim", "price", "seller", "registered_on", "year", "km",
    "transmission", "engine", "hp", "color", "efficiency", "co2", "site_rec", "region",
    "published_since",
]
RAW_SNAPSHOT = T.StructType(
    [T.StructField(name, S) for name in RAW_FIELDS]
    + [T.StructField("scraped_at", NTZ), T.StructField("started_scrape_at", NTZ)]
)
RAW_COLUMNS = [f.name for f in RAW_SNAPSHOT.fields]

# Crawled pages kept for re-extraction.
STORED_PAGES = _struct(
    "page_id BIGINT, url STRING, html STRING, kind STRING, "
    "scraped_at TIMESTAMP_NTZ, started_scrape_at TIMESTAMP_NTZ"
)

# Hand-kept lookups.
COLOR_MAP = _struct("color STRING, color_refined STRING")
MODEL_MAP = _struct("model STRING, model_refined STRING")
REGION_MAP = _struct("dpt STRING, region STRING")
TRIM_MAP = _struct("model STRING, trim STRING, trim_refined STRING, trim_level INT")
MODEL_CLASSES = _struct("model STRING, class STRING")
YEAR_BANDS = _struct("year INT, recency STRING")
KM_BANDS = _struct("km_lower_range INT, km_upper_range INT, km_bracket STRING")
SEARCH_ROOTS = _struct("list_id BIGINT, body STRING")

LOOKUP_SCHEMAS = {
    "color_map": COLOR_MAP,
    "model_map": MODEL_MAP,
    "region_map": REGION_MAP,
    "trim_map": TRIM_MAP,
    "model_classes": MODEL_CLASSES,
    "year_bands": YEAR_BANDS,
    "km_bands": KM_BANDS,
}

# The 15 descriptive attributes a listing takes from its newest sighting, in the
# order used to break ties between differing sightings of one crawl.
LATEST_ATTRIBUTES = [
    "url", "model", "trim", "trim_level", "seller", "year", "registered_on",
    "transmission", "engine", "hp", "color", "efficiency", "co2", "site_rec", "region",
]

# Dimensions of the daily flow, and of the daily inventory.
FLOW_DIMENSIONS = [
    "model", "class", "color", "engine", "hp", "region", "status", "transmission",
    "recency", "km_bracket",
]
INVENTORY_DIMENSIONS = [
    "model", "class", "color", "engine", "region", "transmission", "recency", "km_bracket",
]

STAGED_COLUMNS = [
    "ad_id", "url", "model", "trim", "trim_level", "price", "seller", "registered_on",
    "year", "km", "transmission", "engine", "hp", "color", "efficiency", "co2",
    "site_rec", "region", "published_at", "scraped_at", "started_scrape_at", "scrape_rank",
]
SUMMARY_COLUMNS = [
    "ad_id", "url", "model", "trim", "trim_level", "price", "seller", "year",
    "registered_on", "km", "transmission", "engine", "hp", "color", "efficiency", "co2",
    "site_rec", "region", "last_scraped_at", "last_scrape_rank", "number_scraped",
    "published_at", "sold_at", "status", "time_to_sell",
]
WIDE_COLUMNS = SUMMARY_COLUMNS + ["class", "recency", "km_bracket"]
