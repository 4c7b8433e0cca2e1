"""Column layout of the flight fact table and the lookup values used for labels.

The landing files are comma-separated text with 28 positional fields; the fact
table keeps the first 27 (lower-cased) plus the integer partition column
``year``.  Types are fixed here so no job ever pays for schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 positional fields of a landing CSV line, in file order.  The last one
# is an always-empty artefact of a trailing comma and is dropped on ingest.
CSV_FIELDS: list[tuple[str, T.DataType]] = [
    ("fl_date", T.DateType()),
    ("op_carrier", T.StringType()),
    ("op_carrier_fl_num", T.IntegerType()),
    ("origin", T.StringType()),
    ("dest", T.StringType()),
    ("crs_dep_time", T.DoubleType()),
    ("dep_time", T.DoubleType()),
    ("dep_delay", T.DoubleType()),
    ("taxi_out", T.DoubleType()),
    ("wheels_off", T.DoubleType()),
    ("wheels_on", T.DoubleType()),
    ("taxi_in", T.DoubleType()),
    ("crs_arr_time", T.DoubleType()),
    ("arr_time", T.DoubleType()),
    ("arr_delay", T.DoubleType()),
    ("cancelled", T.DoubleType()),
    ("cancellation_code", T.StringType()),
    ("diverted", T.DoubleType()),
    ("crs_elapsed_time", T.DoubleType()),
    ("actual_elapsed_time", T.DoubleType()),
    ("air_time", T.DoubleType()),
    ("distance", T.DoubleType()),
    ("carrier_delay", T.DoubleType()),
    ("weather_delay", T.DoubleType()),
    ("nas_delay", T.DoubleType()),
    ("security_delay", T.DoubleType()),
    ("late_aircraft_delay", T.DoubleType()),
    ("unnamed_27", T.StringType()),
]

ARTEFACT_FIELD = "unnamed_27"

CSV_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CSV_FIELDS])

# Fact table: the 27 data fields plus the partition column.
DATA_FIELDS = [(n, t) for n, t in CSV_FIELDS if n != ARTEFACT_FIELD]
FACT_COLUMNS = [n for n, _ in DATA_FIELDS] + ["year"]
FACT_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in DATA_FIELDS]
    + [T.StructField("year", T.IntegerType(), True)]
)

# Options that make Spark's CSV parser bind fields strictly by position:
# no quoting, exact yyyy-MM-dd dates (no lenient fallback), bad values to NULL.
CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "dateFormat": "yyyy-MM-dd",
    "quote": "\u0000",
    "escape": "\u0000",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
}

# A landing file holds one year of flights and is named "{year}.csv".
YEAR_FILE_PATTERN = r"(?:^|/)(\d{4})\.csv$"

# Arrival delay, in minutes, from which a flight counts as delayed.
DELAY_THRESHOLD_MIN = 15

# Carrier display names by two-character code, as shown to users.
CARRIER_NAMES = {
    "AA": "American Airlines",
    "AS": "Alaska Airlines",
    "B6": "JetBlue Airways",
    "CO": "Continental Airlines (until 2011)",
    "DL": "Delta Air Lines",
    "EV": "ExpressJet",
    "F9": "Frontier Airlines",
    "FL": "AirTran Airways",
    "G4": "Allegiant Air",
    "HA": "Hawaiian Airlines",
    "MQ": "Envoy Air (American Eagle)",
    "NK": "Spirit Airlines",
    "NW": "Northwest Airlines (until 2010)",
    "OH": "PSA Airlines",
    "OO": "SkyWest Airlines",
    "UA": "United Airlines",
    "US": "US Airways (until 2015)",
    "VX": "Virgin America (until 2018)",
    "WN": "Southwest Airlines",
    "XE": "ExpressJet (Continental)",
    "YV": "Mesa Airlines",
    "YX": "Republic Airways",
    "9E": "Endeavor Air",
}
OTHER_CARRIER = "other carrier"

# Cancellation reason codes.
CANCELLATION_CAUSES = {
    "A": "Carrier",
    "B": "Weather",
    "C": "NAS (air traffic control)",
    "D": "Security",
}

# Spark's dayofweek(): 1 is Sunday, 7 is Saturday.
WEEKDAY_NAMES = {1: "Sun", 2: "Mon", 3: "Tue", 4: "Wed", 5: "Thu", 6: "Fri", 7: "Sat"}

MONTH_NAMES = {
    1: "Jan", 2: "Feb", 3: "Mar", 4: "Apr", 5: "May", 6: "Jun",
    7: "Jul", 8: "Aug", 9: "Sep", 10: "Oct", 11: "Nov", 12: "Dec",
}

# The five causes of arrival delay: fact column, summary column and label.
DELAY_CAUSES = [
    ("carrier_delay", "sum_carrier_delay", "Carrier"),
    ("weather_delay", "sum_weather_delay", "Weather"),
    ("nas_delay", "sum_nas_delay", "NAS (air traffic control)"),
    ("security_delay", "sum_security_delay", "Security"),
    ("late_aircraft_delay", "sum_late_aircraft_delay", "Late aircraft"),
]

# Distance bands.  Exactly 1500 miles and unknown distances fall in "long".
SHORT_BAND = "short (<500 mi)"
MEDIUM_BAND = "medium (500-1500 mi)"
LONG_BAND = "long (>1500 mi)"

DEFAULT_YEARS = (2009, 2018)
