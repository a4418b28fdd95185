"""Declared schemas of every input, intermediate and output table."""

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
TS = T.TimestampNTZType()
DT = T.DateType()
L = T.LongType()
I = T.IntegerType()


def _struct(*fields):
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


# Raw grid rows as landed from the daily source files.
GRID_OBS = _struct(
    ("variable", S), ("time", TS), ("lat", D), ("lon", D), ("value", D),
    ("file_name", S), ("issued_at", TS),
)

# One JSON document of region shapes per country.
SHAPE_FILES = _struct(("file_name", S), ("country", S), ("body", S))

CROP_REGIONS = _struct(
    ("location", S), ("crop", S), ("sub_location", S), ("sub_sub_location", S),
)

CROP_SEASONS = _struct(("crop", S), ("start_month", I), ("end_month", I))

# The warehouse table: insert-order id plus the eight metric columns.
METRIC_HISTORY = _struct(
    ("id", L), ("ts", TS), ("date", DT), ("type", S), ("location", S),
    ("sub_location", S), ("sub_sub_location", S), ("crop", S), ("value", D),
)

# Lines of pipe-delimited export files.
METRIC_CSV = _struct(("file_name", S), ("line_no", L), ("line", S))

# Canonical observation: one value per variable, day and cell.
OBSERVATION = _struct(
    ("variable", S), ("date", DT), ("lat", D), ("lon", D), ("value", D),
)

LANDED_OBSERVATION = _struct(
    ("variable", S), ("date", DT), ("lat", D), ("lon", D), ("value", D),
    ("issued_at", TS), ("file_name", S),
)

# One shape entry of a country document, in file order.
RING = T.ArrayType(T.ArrayType(D))
SHAPE_ENTRY = T.ArrayType(
    _struct(("location", S), ("sub_location", S), ("coordinates", RING))
)

MASK = _struct(("location", S), ("sub_location", S), ("lat", D), ("lon", D))

# A labelled metric row as exported and stored.
METRIC = _struct(
    ("ts", TS), ("date", DT), ("type", S), ("location", S), ("sub_location", S),
    ("sub_sub_location", S), ("crop", S), ("value", D),
)

METRIC_COLUMNS = [f.name for f in METRIC.fields]
BUSINESS_KEY = ["date", "type", "location", "sub_location", "sub_sub_location", "crop"]
LABELS = ["type", "location", "sub_location", "sub_sub_location", "crop"]

# Column types of the SQL warehouse table, by name.
WAREHOUSE_COLUMN_TYPES = {
    "ts": "TIMESTAMP",
    "date": "DATE",
    "type": "VARCHAR(50)",
    "location": "VARCHAR(50)",
    "sub_location": "VARCHAR(50)",
    "sub_sub_location": "VARCHAR(50)",
    "crop": "VARCHAR(50)",
    "value": "DOUBLE",
}

TABLE_SCHEMAS = {
    "grid_obs": GRID_OBS,
    "shape_files": SHAPE_FILES,
    "crop_regions": CROP_REGIONS,
    "crop_seasons": CROP_SEASONS,
    "metric_history": METRIC_HISTORY,
    "metric_csv": METRIC_CSV,
}
