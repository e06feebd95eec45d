-- Fare movement per itinerary.
WITH {cleaned},
{fact},
p AS (SELECT *, lag(totalFare) OVER (PARTITION BY legId, flightDate, startingAirport, destinationAirport ORDER BY searchDate, totalFare) AS prev FROM fact WHERE totalFare IS NOT NULL)
SELECT legId, flightDate, startingAirport, destinationAirport, count(*)::BIGINT AS fares_seen, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> totalFare)::BIGINT AS fare_changes,
  avg(totalFare) AS mean_fare, stddev_pop(totalFare) AS stddev_fare,
  CASE WHEN avg(totalFare) <> 0 THEN stddev_pop(totalFare) / avg(totalFare) END AS cv,
  max(totalFare) - min(totalFare) AS fare_range
FROM p GROUP BY ALL
