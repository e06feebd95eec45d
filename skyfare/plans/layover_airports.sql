-- Connection counts per airport.
WITH {cleaned},
conn AS (
  SELECT legId, startingAirport, destinationAirport, totalFare, searchDate, flightDate, i, n,
    a4[i] AS airport,
    (CASE WHEN regexp_full_match(a0[i + 1], '-?[0-9]+') THEN TRY_CAST(a0[i + 1] AS BIGINT) END
     - CASE WHEN regexp_full_match(a2[i], '-?[0-9]+') THEN TRY_CAST(a2[i] AS BIGINT) END) / 60.0 AS minutes
  FROM (SELECT *, string_split(segmentsDepartureTimeEpochSeconds, '||') AS a0,
               string_split(segmentsArrivalTimeEpochSeconds, '||') AS a2,
               string_split(segmentsArrivalAirportCode, '||') AS a4,
               len(string_split(segmentsDepartureTimeEpochSeconds, '||')) AS n FROM cleaned) x,
       generate_series(1, n - 1) AS t(i)
  WHERE n >= 2
)
SELECT airport, count(*)::BIGINT AS connections, count(DISTINCT legId)::BIGINT AS distinct_legs,
  count(DISTINCT (startingAirport, destinationAirport))::BIGINT AS distinct_routes
FROM conn WHERE airport IS NOT NULL GROUP BY 1
