-- Average fare with each flag true against false, per route.
WITH {cleaned},
{fact},
p AS (SELECT * FROM fact WHERE totalFare IS NOT NULL),
u AS (
  SELECT startingAirport, destinationAirport, 'isNonStop' AS flag_name, isNonStop AS v, totalFare FROM p
  UNION ALL SELECT startingAirport, destinationAirport, 'isBasicEconomy', isBasicEconomy, totalFare FROM p
  UNION ALL SELECT startingAirport, destinationAirport, 'isRefundable', isRefundable, totalFare FROM p
)
SELECT startingAirport, destinationAirport, flag_name,
  count(*) FILTER (WHERE v)::BIGINT AS rows_true, count(*) FILTER (WHERE NOT v)::BIGINT AS rows_false,
  avg(totalFare) FILTER (WHERE v) AS avg_fare_true, avg(totalFare) FILTER (WHERE NOT v) AS avg_fare_false,
  avg(totalFare) FILTER (WHERE v) - avg(totalFare) FILTER (WHERE NOT v) AS premium
FROM u GROUP BY ALL
