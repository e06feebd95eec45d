-- Share of tracked itineraries whose latest daily fare is below their first, per route and booking window.
WITH {cleaned},
{fact},
daily AS (
  SELECT legId, flightDate, startingAirport, destinationAirport, searchDate, count(*) AS day_rows, min(totalFare) AS day_min, max(totalFare) AS day_max
  FROM fact GROUP BY ALL
),
per_key AS (
SELECT legId, flightDate, startingAirport, destinationAirport, min(searchDate) AS first_search_date, max(searchDate) AS last_search_date,
  count(*)::BIGINT AS search_days, arg_min_null(day_min, searchDate) AS first_fare, arg_max_null(day_min, searchDate) AS latest_fare,
  arg_max_null(day_min, searchDate) - arg_min_null(day_min, searchDate) AS fare_change,
  min(day_min) AS min_fare, max(day_max) AS max_fare
FROM daily GROUP BY ALL
)
SELECT startingAirport, destinationAirport, CAST(flightDate - first_search_date AS INTEGER) AS days_ahead_at_first_search,
  count(*)::BIGINT AS itineraries,
  count(*) FILTER (WHERE latest_fare < first_fare)::BIGINT AS dropped,
  count(*) FILTER (WHERE latest_fare > first_fare)::BIGINT AS rose,
  (count(*) FILTER (WHERE latest_fare < first_fare))::DOUBLE / count(*) AS drop_share,
  avg(CASE WHEN latest_fare < first_fare THEN first_fare - latest_fare END) AS avg_drop
FROM per_key
WHERE search_days >= 2 AND first_fare IS NOT NULL AND latest_fare IS NOT NULL
GROUP BY ALL
