-- Cheapest pair of separately sold itineraries per route and date, all pairs compared.
WITH {cleaned},
offers AS (
  SELECT startingAirport AS a, destinationAirport AS b, flightDate, totalFare AS fare,
    CASE WHEN regexp_full_match(split_part(segmentsDepartureTimeEpochSeconds, '||', 1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(segmentsDepartureTimeEpochSeconds, '||', 1) AS BIGINT) END AS departs,
    CASE WHEN regexp_full_match(split_part(segmentsArrivalTimeEpochSeconds, '||', -1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(segmentsArrivalTimeEpochSeconds, '||', -1) AS BIGINT) END AS arrives
  FROM cleaned WHERE totalFare IS NOT NULL
  QUALIFY searchDate = max(searchDate) OVER (PARTITION BY legId, flightDate, startingAirport, destinationAirport)
),
distinct_offers AS (SELECT DISTINCT * FROM offers),
pairs AS (
  SELECT x.a, y.b, x.flightDate, round(x.fare + y.fare, 2) AS fare, x.b AS via
  FROM distinct_offers x JOIN distinct_offers y ON x.b = y.a AND y.departs BETWEEN x.arrives + 7200 AND x.arrives + 43200 AND y.b <> x.a
),
through AS (SELECT a, b, flightDate, min(fare) AS fare FROM offers GROUP BY ALL)
SELECT p.a AS startingAirport, p.b AS destinationAirport, p.flightDate, p.fare AS combined_fare, p.via AS via_airport, t.fare AS through_fare
FROM pairs p LEFT JOIN through t ON t.a = p.a AND t.b = p.b AND t.flightDate = p.flightDate
QUALIFY row_number() OVER (PARTITION BY p.a, p.b, p.flightDate ORDER BY p.fare, p.via) = 1
