-- Latest observed state of every itinerary.
WITH {cleaned},
{fact},
daily AS (
  SELECT legId, flightDate, startingAirport, destinationAirport, searchDate, count(*) AS day_rows, min(totalFare) AS day_min, max(totalFare) AS day_max
  FROM fact GROUP BY ALL
)
SELECT legId, flightDate, startingAirport, destinationAirport, max(searchDate) AS latest_search_date,
  arg_max_null(day_rows, searchDate)::BIGINT AS latest_rows, arg_max_null(day_min, searchDate) AS latest_min_fare,
  arg_max_null(day_max, searchDate) AS latest_max_fare, sum(day_rows)::BIGINT AS observations
FROM daily GROUP BY ALL
