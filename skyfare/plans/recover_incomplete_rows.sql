-- Cleaned rows after taking missing flight details from other rows of the same leg, where those agree.
WITH {cleaned},
legs AS (
  SELECT legId AS leg,
    CASE WHEN count(DISTINCT flightDate) = 1 THEN min(flightDate) END AS one_flightDate,
    CASE WHEN count(DISTINCT startingAirport) = 1 THEN min(startingAirport) END AS one_startingAirport,
    CASE WHEN count(DISTINCT destinationAirport) = 1 THEN min(destinationAirport) END AS one_destinationAirport,
    CASE WHEN count(DISTINCT segmentsDepartureTimeRaw) = 1 THEN min(segmentsDepartureTimeRaw) END AS one_segmentsDepartureTimeRaw,
    CASE WHEN count(DISTINCT segmentsArrivalTimeRaw) = 1 THEN min(segmentsArrivalTimeRaw) END AS one_segmentsArrivalTimeRaw,
    CASE WHEN count(DISTINCT segmentsArrivalAirportCode) = 1 THEN min(segmentsArrivalAirportCode) END AS one_segmentsArrivalAirportCode,
    CASE WHEN count(DISTINCT segmentsDepartureAirportCode) = 1 THEN min(segmentsDepartureAirportCode) END AS one_segmentsDepartureAirportCode
  FROM parsed WHERE legId IS NOT NULL GROUP BY legId
),
filled AS (
  SELECT parsed.* REPLACE (
    coalesce(flightDate, one_flightDate) AS flightDate,
    coalesce(startingAirport, one_startingAirport) AS startingAirport,
    coalesce(destinationAirport, one_destinationAirport) AS destinationAirport,
    coalesce(segmentsDepartureTimeRaw, one_segmentsDepartureTimeRaw) AS segmentsDepartureTimeRaw,
    coalesce(segmentsArrivalTimeRaw, one_segmentsArrivalTimeRaw) AS segmentsArrivalTimeRaw,
    coalesce(segmentsArrivalAirportCode, one_segmentsArrivalAirportCode) AS segmentsArrivalAirportCode,
    coalesce(segmentsDepartureAirportCode, one_segmentsDepartureAirportCode) AS segmentsDepartureAirportCode)
  FROM parsed LEFT JOIN legs ON legId = leg
)
SELECT DISTINCT * FROM filled
WHERE legId IS NOT NULL AND searchDate IS NOT NULL
  AND flightDate IS NOT NULL
  AND startingAirport IS NOT NULL
  AND destinationAirport IS NOT NULL
  AND segmentsDepartureTimeRaw IS NOT NULL
  AND segmentsArrivalTimeRaw IS NOT NULL
  AND segmentsArrivalAirportCode IS NOT NULL
  AND segmentsDepartureAirportCode IS NOT NULL
