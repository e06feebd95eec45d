-- Raw volume per parsed search date.
WITH r AS (SELECT CASE WHEN regexp_full_match(trim(searchDate), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(trim(searchDate), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(trim(searchDate), '%Y-%m-%d') AS DATE) END AS d, * FROM itineraries_raw),
dr AS (SELECT d, count(*) AS n FROM (SELECT DISTINCT * FROM itineraries_raw) x, LATERAL (SELECT CASE WHEN regexp_full_match(trim(x.searchDate), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(trim(x.searchDate), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(trim(x.searchDate), '%Y-%m-%d') AS DATE) END AS d) GROUP BY d)
SELECT r.d AS searchDate, count(*)::BIGINT AS raw_rows, any_value(dr.n)::BIGINT AS distinct_rows,
       count(DISTINCT legId)::BIGINT AS distinct_legs,
       count(DISTINCT CASE WHEN startingAirport IS NOT NULL AND destinationAirport IS NOT NULL THEN (startingAirport, destinationAirport) END)::BIGINT AS distinct_routes
FROM r LEFT JOIN dr ON r.d IS NOT DISTINCT FROM dr.d
GROUP BY r.d
