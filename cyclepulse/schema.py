"""Trip schema and the domain constants shared by every module."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 13 columns of a trip record, in export order.
TRIP_FIELDS = [
    ("ride_id", StringType()),
    ("rideable_type", StringType()),
    ("started_at", TimestampNTZType()),
    ("ended_at", TimestampNTZType()),
    ("start_station_name", StringType()),
    ("start_station_id", StringType()),
    ("end_station_name", StringType()),
    ("end_station_id", StringType()),
    ("start_lat", DoubleType()),
    ("start_lng", DoubleType()),
    ("end_lat", DoubleType()),
    ("end_lng", DoubleType()),
    ("member_casual", StringType()),
]
TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]
TRIP_SCHEMA = StructType([StructField(n, t, True) for n, t in TRIP_FIELDS])

# Columns added by cleaning, in output order.
ENRICHED_FIELDS = [
    ("duration_s", DoubleType()),
    ("start_weekday", StringType()),
    ("end_weekday", StringType()),
    ("start_day", StringType()),
    ("start_month", StringType()),
    ("start_year", StringType()),
    ("start_date", DateType()),
    ("distance_km", DoubleType()),
]
CLEAN_COLUMNS = TRIP_COLUMNS + [name for name, _ in ENRICHED_FIELDS]
CLEAN_SCHEMA = StructType(
    [StructField(n, t, True) for n, t in TRIP_FIELDS + ENRICHED_FIELDS]
)

# Provenance columns carried by rows parsed from the export folder.
LINE_KEY_FIELDS = [("file_id", LongType()), ("line_number", LongType())]
LINE_KEY_COLUMNS = [name for name, _ in LINE_KEY_FIELDS]
SCANNED_SCHEMA = StructType(
    [StructField(n, t, True) for n, t in LINE_KEY_FIELDS + TRIP_FIELDS]
)

# Rider types, in the order reports place them.
RIDER_TYPES = ["casual", "member"]
# Bike types, in the column order of the bike-mix reports.
BIKE_TYPES = ["electric_bike", "classic_bike", "docked_bike"]
# Bike types in the category order of the bar charts (alphabetical).
BIKE_CHART_ORDER = ["classic_bike", "docked_bike", "electric_bike"]
# English three-letter weekday names, Monday first.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
# Equatorial Earth radius in km (WGS84 semi-major axis), the haversine default.
EARTH_RADIUS_KM = 6378.137
# Probability of the route-score cut: routes at or above this quantile are "top".
TOP_ROUTE_QUANTILE = 0.8
# Default probabilities of the duration quantile table.
DEFAULT_QUANTILES = [0.25, 0.5, 0.75, 0.8, 0.9, 0.99]
# Names of the partition columns of a saved clean-trip table.
PARTITION_COLUMNS = ["start_year", "start_month"]
