-- Five lowest latest fares per route.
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
rk AS (SELECT *, row_number() OVER (PARTITION BY startingAirport, destinationAirport ORDER BY latest_fare, flightDate, legId) AS rn FROM lf)
SELECT startingAirport, destinationAirport, CAST(rn AS INTEGER) AS fare_rank, legId, flightDate, latest_fare
FROM rk WHERE rn <= 5
