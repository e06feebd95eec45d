-- Surrogate keys held by more than one fact row.
WITH {cleaned},
{fact}
SELECT itinerary_sk, count(*)::BIGINT AS fact_rows, count(DISTINCT totalFare)::BIGINT AS distinct_total_fares,
  min(totalFare) AS min_total_fare, max(totalFare) AS max_total_fare
FROM fact GROUP BY itinerary_sk HAVING count(*) > 1
