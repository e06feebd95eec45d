-- Fare per mile statistics and dense rank per route.
WITH {cleaned},
{fact},
r AS (
  SELECT startingAirport, destinationAirport, count(*)::BIGINT AS observations,
    avg(totalFare / totalTravelDistance) AS avg_fare_per_mile, min(totalFare / totalTravelDistance) AS min_fare_per_mile,
    max(totalFare / totalTravelDistance) AS max_fare_per_mile
  FROM fact WHERE totalFare IS NOT NULL AND totalTravelDistance > 0 GROUP BY ALL
)
SELECT *, CAST(dense_rank() OVER (ORDER BY avg_fare_per_mile DESC) AS INTEGER) AS route_rank FROM r
