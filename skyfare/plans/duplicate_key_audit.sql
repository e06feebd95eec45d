-- Observation keys shared by more than one distinct raw row.
WITH d AS (SELECT DISTINCT * FROM itineraries_raw),
k AS (
  SELECT legId, strftime(CASE WHEN regexp_full_match(trim(searchDate), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(trim(searchDate), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(trim(searchDate), '%Y-%m-%d') AS DATE) END, '%Y%m%d') AS formatted_search_date,
         strftime(CASE WHEN regexp_full_match(trim(flightDate), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(trim(flightDate), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(trim(flightDate), '%Y-%m-%d') AS DATE) END, '%Y%m%d') AS formatted_flight_date,
         startingAirport, destinationAirport
  FROM d
)
SELECT legId, formatted_search_date, formatted_flight_date, startingAirport, destinationAirport,
       count(*) AS duplicate_count
FROM k
WHERE legId IS NOT NULL AND formatted_search_date IS NOT NULL AND formatted_flight_date IS NOT NULL
  AND startingAirport IS NOT NULL AND destinationAirport IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
ORDER BY duplicate_count DESC, legId, formatted_search_date, formatted_flight_date, startingAirport, destinationAirport
