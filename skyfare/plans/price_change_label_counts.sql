-- Fare move labels between consecutive observations, per route.
WITH {cleaned},
{fact},
ser AS (
  SELECT *, lag(totalFare) OVER w AS prev_fare, lag(searchDate) OVER w AS prev_date,
         row_number() OVER w AS rn
  FROM fact
  WINDOW w AS (PARTITION BY legId, flightDate, startingAirport, destinationAirport ORDER BY searchDate, totalFare ASC NULLS FIRST)
)
SELECT startingAirport, destinationAirport,
  CASE WHEN prev_fare IS NULL THEN 'N/A' WHEN totalFare > prev_fare THEN 'HIGHER'
       WHEN totalFare < prev_fare THEN 'LOWER' ELSE 'SAME' END AS label,
  count(*)::BIGINT AS row_count
FROM ser GROUP BY ALL
