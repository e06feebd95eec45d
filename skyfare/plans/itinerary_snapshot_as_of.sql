-- What was known about every itinerary on 2026-04-15.
WITH {cleaned},
{fact},
daily AS (
  SELECT legId, flightDate, startingAirport, destinationAirport, searchDate, count(*) AS day_rows, min(totalFare) AS day_min, max(totalFare) AS day_max
  FROM fact WHERE searchDate <= DATE '2026-04-15' GROUP BY ALL
)
SELECT legId, flightDate, startingAirport, destinationAirport, max(searchDate) AS snapshot_search_date,
  arg_max_null(day_rows, searchDate)::BIGINT AS rows_on_date, arg_max_null(day_min, searchDate) AS min_fare,
  arg_max_null(day_max, searchDate) AS max_fare, sum(day_rows)::BIGINT AS observations_so_far
FROM daily GROUP BY ALL
