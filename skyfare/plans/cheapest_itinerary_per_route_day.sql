-- Leg with the lowest latest fare per route and flight date.
WITH {cleaned},
{fact},
daily AS (
  SELECT legId, flightDate, startingAirport, destinationAirport, searchDate, count(*) AS day_rows, min(totalFare) AS day_min, max(totalFare) AS day_max
  FROM fact GROUP BY ALL
),
lf AS (
  SELECT legId, flightDate, startingAirport, destinationAirport, arg_max(day_min, searchDate) AS latest_fare, max(searchDate) AS latest_search_date
  FROM daily WHERE day_min IS NOT NULL GROUP BY ALL
),
rk AS (SELECT *, row_number() OVER (PARTITION BY flightDate, startingAirport, destinationAirport ORDER BY latest_fare, legId) AS rn,
              count(*) OVER (PARTITION BY flightDate, startingAirport, destinationAirport) AS candidates FROM lf)
SELECT flightDate, startingAirport, destinationAirport, legId, latest_fare, latest_search_date, candidates::BIGINT AS candidates
FROM rk WHERE rn = 1
