-- Chained fare index by search week over cells of route and weeks ahead that both weeks have.
WITH {cleaned},
cells AS (
  SELECT date_trunc('week', searchDate)::DATE AS week, startingAirport, destinationAirport, floor((flightDate - searchDate) / 7.0) AS ahead, avg(totalFare) AS fare
  FROM cleaned WHERE totalFare > 0 AND isfinite(totalFare) GROUP BY ALL
),
weeks AS (SELECT week, lag(week) OVER (ORDER BY week) AS before FROM (SELECT DISTINCT week FROM cells)),
changes AS (
  SELECT w.week, count(p.fare) AS matched, geometric_mean(c.fare / p.fare) AS change
  FROM weeks w JOIN cells c ON c.week = w.week
  LEFT JOIN cells p ON p.week = w.before AND p.startingAirport = c.startingAirport AND p.destinationAirport = c.destinationAirport AND p.ahead = c.ahead
  GROUP BY w.week
)
SELECT week AS search_week, matched AS matched_cells, change AS weekly_change,
  100 * product(coalesce(change, 1)) OVER (ORDER BY week) AS fare_index
FROM changes
