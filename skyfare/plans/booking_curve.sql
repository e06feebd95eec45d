-- Fares by days before departure, non-stop and connecting apart.
WITH {cleaned},
{fact}
SELECT CAST(flightDate - searchDate AS INTEGER) AS days_ahead, isNonStop, count(*)::BIGINT AS observations,
  avg(totalFare) AS avg_fare, min(totalFare) AS min_fare, max(totalFare) AS max_fare,
  avg(CASE WHEN totalTravelDistance > 0 THEN totalFare / totalTravelDistance END) AS avg_fare_per_mile
FROM fact WHERE totalFare IS NOT NULL GROUP BY ALL
