-- Share of observations arriving on a later day, per route.
WITH {cleaned},
{fact}
SELECT startingAirport, destinationAirport, count(elapsedDays)::BIGINT AS rows_known,
  count(*) FILTER (WHERE elapsedDays > 0)::BIGINT AS overnight_rows,
  (count(*) FILTER (WHERE elapsedDays > 0)) / count(elapsedDays) AS overnight_share,
  max(elapsedDays) AS max_elapsed_days
FROM fact GROUP BY ALL HAVING count(elapsedDays) > 0
