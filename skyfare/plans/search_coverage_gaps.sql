-- Search days, missing days and longest gap per itinerary.
WITH {cleaned},
{fact},
d AS (SELECT DISTINCT legId, flightDate, startingAirport, destinationAirport, searchDate FROM fact),
g AS (SELECT *, searchDate - lag(searchDate) OVER (PARTITION BY legId, flightDate, startingAirport, destinationAirport ORDER BY searchDate) AS gap FROM d)
SELECT legId, flightDate, startingAirport, destinationAirport, min(searchDate) AS first_search_date, max(searchDate) AS last_search_date, count(*)::BIGINT AS search_days,
  (max(searchDate) - min(searchDate) + 1 - count(*))::BIGINT AS missing_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY ALL
