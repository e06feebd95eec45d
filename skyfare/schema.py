"""Schemas and column lists of the itinerary model."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the raw extract, in file order, with the types they land as.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("legId", T.StringType()),
    ("searchDate", T.StringType()),
    ("flightDate", T.StringType()),
    ("startingAirport", T.StringType()),
    ("destinationAirport", T.StringType()),
    ("fareBasisCode", T.StringType()),
    ("travelDuration", T.StringType()),
    ("elapsedDays", T.LongType()),
    ("isBasicEconomy", T.BooleanType()),
    ("isRefundable", T.BooleanType()),
    ("isNonStop", T.BooleanType()),
    ("baseFare", T.DoubleType()),
    ("totalFare", T.DoubleType()),
    ("seatsRemaining", T.LongType()),
    ("totalTravelDistance", T.LongType()),
    ("segmentsDepartureTimeEpochSeconds", T.StringType()),
    ("segmentsDepartureTimeRaw", T.StringType()),
    ("segmentsArrivalTimeEpochSeconds", T.StringType()),
    ("segmentsArrivalTimeRaw", T.StringType()),
    ("segmentsArrivalAirportCode", T.StringType()),
    ("segmentsDepartureAirportCode", T.StringType()),
    ("segmentsAirlineName", T.StringType()),
    ("segmentsAirlineCode", T.StringType()),
    ("segmentsEquipmentDescription", T.StringType()),
    ("segmentsDurationInSeconds", T.StringType()),
    ("segmentsDistance", T.StringType()),
    ("segmentsCabinCode", T.StringType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

# The fare-update feed: a message id and delivery time ahead of the raw columns.
UPDATE_SCHEMA = T.StructType(
    [T.StructField("update_id", T.LongType(), True), T.StructField("arrival_ts", T.TimestampType(), True)]
    + list(RAW_SCHEMA.fields)
)

DATE_COLUMNS = ["searchDate", "flightDate"]

# One fare series: every observation of one leg on one flight date and route.
ITINERARY_KEY = ["legId", "flightDate", "startingAirport", "destinationAirport"]
# One observation: the series key plus the day it was seen.
OBSERVATION_KEY = ["legId", "searchDate", "flightDate", "startingAirport", "destinationAirport"]
ROUTE = ["startingAirport", "destinationAirport"]

# Values a raw row needs to enter the cleaned table (dates after parsing).
REQUIRED_COLUMNS = [
    "legId",
    "searchDate",
    "flightDate",
    "startingAirport",
    "destinationAirport",
    "segmentsDepartureTimeRaw",
    "segmentsArrivalTimeRaw",
    "segmentsArrivalAirportCode",
    "segmentsDepartureAirportCode",
]

# Packed per-segment lists, in table order. The first one drives the segment count.
PACKED_COLUMNS = [n for n in RAW_COLUMNS if n.startswith("segments")]
DRIVING_COLUMN = "segmentsDepartureTimeEpochSeconds"
# Lists that may be shorter than the driving list without failing the unpack.
LENIENT_PACKED = ["segmentsDistance"]

# Itinerary-level columns carried into the fact table.
FACT_BASE_COLUMNS = RAW_COLUMNS[:15]
FACT_COLUMNS = FACT_BASE_COLUMNS + ["is_current", "itinerary_sk"]


def segment_column(packed: str) -> str:
    """Name of the unpacked attribute of a packed list: segmentsX becomes segmentX."""
    return "segment" + packed[len("segments"):]


SEGMENT_ATTRIBUTES = [segment_column(c) for c in PACKED_COLUMNS]
SEGMENT_COLUMNS = [
    "itinerary_sk",
    "segment_sk",
    "legId",
    "searchDate",
    "flightDate",
    "startingAirport",
    "destinationAirport",
    "segment_index",
] + SEGMENT_ATTRIBUTES

# Fields of each nested segment in the price report, in this order.
DETAIL_FIELDS = [
    "segmentDepartureTimeRaw",
    "segmentArrivalTimeRaw",
    "segmentArrivalAirportCode",
    "segmentDepartureAirportCode",
]

# Names the model's stored objects carry in the catalog.
CLEANED_TABLE = "itinerary_cleaned_table"
FACT_TABLE = "itineraries_fact_table"
SEGMENT_TABLE = "itinerary_dimension_segments"
PRICE_VIEW = "price_analysis"
FLIGHT_TYPE_VIEW = "flights_type_analysis"


def ddl(schema: T.StructType) -> str:
    """DDL text of a schema, for readers that take a schema string."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
