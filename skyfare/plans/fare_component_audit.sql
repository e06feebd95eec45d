-- Fare component checks per route.
WITH {cleaned},
{fact}
SELECT startingAirport, destinationAirport, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE baseFare IS NULL OR totalFare IS NULL)::BIGINT AS missing_component,
  count(*) FILTER (WHERE totalFare < baseFare)::BIGINT AS total_below_base,
  avg(totalFare - baseFare) AS avg_fees, max(totalFare - baseFare) AS max_fees
FROM fact GROUP BY ALL
