-- Fares by flight and search weekday, Monday = 1.
WITH {cleaned},
{fact}
SELECT CAST(isodow(flightDate) AS INTEGER) AS flight_weekday, CAST(isodow(searchDate) AS INTEGER) AS search_weekday,
  count(*)::BIGINT AS observations, avg(totalFare) AS avg_fare, min(totalFare) AS min_fare, max(totalFare) AS max_fare
FROM fact WHERE totalFare IS NOT NULL GROUP BY ALL
