-- First and latest daily fare of each itinerary, with extremes.
WITH {cleaned},
{fact},
daily AS (
  SELECT legId, flightDate, startingAirport, destinationAirport, searchDate, count(*) AS day_rows, min(totalFare) AS day_min, max(totalFare) AS day_max
  FROM fact GROUP BY ALL
)
SELECT legId, flightDate, startingAirport, destinationAirport, min(searchDate) AS first_search_date, max(searchDate) AS last_search_date,
  count(*)::BIGINT AS search_days, arg_min_null(day_min, searchDate) AS first_fare, arg_max_null(day_min, searchDate) AS latest_fare,
  arg_max_null(day_min, searchDate) - arg_min_null(day_min, searchDate) AS fare_change,
  min(day_min) AS min_fare, max(day_max) AS max_fare
FROM daily GROUP BY ALL
