"""Small hand-built itinerary rows for tests; every value is made up."""

from __future__ import annotations

from skyfare.schema import RAW_COLUMNS, RAW_SCHEMA

ONE_SEGMENT = {
    "legId": "A",
    "searchDate": "2022-04-16",
    "flightDate": "2022-05-01",
    "startingAirport": "ATL",
    "destinationAirport": "BOS",
    "fareBasisCode": "FB0",
    "travelDuration": "PT2H30M",
    "elapsedDays": 0,
    "isBasicEconomy": False,
    "isRefundable": False,
    "isNonStop": True,
    "baseFare": 70.0,
    "totalFare": 200.0,
    "seatsRemaining": 5,
    "totalTravelDistance": 947,
    "segmentsDepartureTimeEpochSeconds": "1651406400",
    "segmentsDepartureTimeRaw": "2022-05-01T08:00:00-04:00",
    "segmentsArrivalTimeEpochSeconds": "1651415400",
    "segmentsArrivalTimeRaw": "2022-05-01T10:30:00-04:00",
    "segmentsArrivalAirportCode": "BOS",
    "segmentsDepartureAirportCode": "ATL",
    "segmentsAirlineName": "Air 0",
    "segmentsAirlineCode": "A0",
    "segmentsEquipmentDescription": "Jet 0",
    "segmentsDurationInSeconds": "9000",
    "segmentsDistance": "947",
    "segmentsCabinCode": "coach",
}

TWO_SEGMENTS = dict(
    ONE_SEGMENT,
    travelDuration="PT4H",
    isNonStop=False,
    totalTravelDistance=955,
    segmentsDepartureTimeEpochSeconds="1651406400||1651413600",
    segmentsDepartureTimeRaw="2022-05-01T08:00:00-04:00||2022-05-01T10:00:00-04:00",
    segmentsArrivalTimeEpochSeconds="1651410000||1651420800",
    segmentsArrivalTimeRaw="2022-05-01T09:00:00-04:00||2022-05-01T12:00:00-04:00",
    segmentsArrivalAirportCode="CLT||BOS",
    segmentsDepartureAirportCode="ATL||CLT",
    segmentsAirlineName="Air 0||Air 1",
    segmentsAirlineCode="A0||A1",
    segmentsEquipmentDescription="Jet 0||Jet 1",
    segmentsDurationInSeconds="3600||7200",
    segmentsDistance="227||728",
    segmentsCabinCode="coach||coach",
)


def row(segments: int = 1, **overrides) -> dict:
    base = ONE_SEGMENT if segments == 1 else TWO_SEGMENTS
    return dict(base, **overrides)


def raw_frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def golden_rows() -> list[dict]:
    """Fifteen observations covering ties, NULL fares, missing lists and invalid dates."""
    return [
        row(2, searchDate="2022-04-16", totalFare=200.0, seatsRemaining=9),
        row(2, searchDate="2022-04-16", totalFare=200.0, seatsRemaining=9),
        row(2, searchDate="2022-04-17", totalFare=250.0, seatsRemaining=9),
        row(2, searchDate="2022-04-18", totalFare=180.0, seatsRemaining=10),
        row(2, searchDate="2022-04-20", totalFare=180.0, seatsRemaining=9),
        row(1, legId="B", searchDate="2022-04-16", totalFare=None, isBasicEconomy=True),
        row(1, legId="B", searchDate="2022-04-17", totalFare=100.0, isBasicEconomy=True),
        row(1, legId="B", searchDate="2022-04-18", totalFare=None, isBasicEconomy=True),
        row(2, legId="C", totalFare=300.0, isBasicEconomy=True, seatsRemaining=5, segmentsDistance="227"),
        row(1, legId="D", totalFare=150.0, segmentsDepartureTimeEpochSeconds=None),
        row(1, legId="E", totalFare=120.0, isNonStop=None),
        row(1, legId=None, totalFare=80.0),
        row(1, legId="F", searchDate="2022-02-30", totalFare=80.0),
        row(1, legId="G", totalFare=90.0, segmentsArrivalTimeRaw=None),
        row(1, legId="G", totalFare=95.0, segmentsArrivalTimeRaw=None),
    ]
