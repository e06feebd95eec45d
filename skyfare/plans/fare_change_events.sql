-- Observations whose fare differs from the previous one of the series.
WITH {cleaned},
{fact},
ser AS (
  SELECT *, lag(totalFare) OVER w AS prev_fare, lag(searchDate) OVER w AS prev_date,
         row_number() OVER w AS rn
  FROM fact
  WINDOW w AS (PARTITION BY legId, flightDate, startingAirport, destinationAirport ORDER BY searchDate, totalFare ASC NULLS FIRST)
)
SELECT legId, flightDate, startingAirport, destinationAirport, searchDate, prev_fare AS previous_fare, totalFare, totalFare - prev_fare AS change_amount,
  CASE WHEN totalFare > prev_fare THEN 'HIGHER' ELSE 'LOWER' END AS direction,
  CAST(searchDate - prev_date AS INTEGER) AS days_since_previous
FROM ser WHERE totalFare IS NOT NULL AND prev_fare IS NOT NULL AND totalFare <> prev_fare
