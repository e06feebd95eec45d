-- Raw rows failing each quality check.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(trim(searchDate), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(trim(searchDate), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(trim(searchDate), '%Y-%m-%d') AS DATE) END AS sd, CASE WHEN regexp_full_match(trim(flightDate), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(trim(flightDate), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(trim(flightDate), '%Y-%m-%d') AS DATE) END AS fd FROM itineraries_raw)
SELECT 'total_rows' AS check_name, count(*)::BIGINT AS failing_rows FROM r
UNION ALL SELECT 'missing_legId', count(*) FILTER (WHERE legId IS NULL) FROM r
UNION ALL SELECT 'bad_searchDate', count(*) FILTER (WHERE sd IS NULL) FROM r
UNION ALL SELECT 'bad_flightDate', count(*) FILTER (WHERE fd IS NULL) FROM r
UNION ALL SELECT 'missing_startingAirport', count(*) FILTER (WHERE startingAirport IS NULL) FROM r
UNION ALL SELECT 'missing_destinationAirport', count(*) FILTER (WHERE destinationAirport IS NULL) FROM r
UNION ALL SELECT 'missing_required_segment_list', count(*) FILTER (WHERE segmentsDepartureTimeRaw IS NULL OR segmentsArrivalTimeRaw IS NULL OR segmentsArrivalAirportCode IS NULL OR segmentsDepartureAirportCode IS NULL) FROM r
UNION ALL SELECT 'missing_driving_list', count(*) FILTER (WHERE segmentsDepartureTimeEpochSeconds IS NULL) FROM r
UNION ALL SELECT 'missing_totalFare', count(*) FILTER (WHERE totalFare IS NULL) FROM r
UNION ALL SELECT 'exact_duplicate_rows', (SELECT count(*) FROM itineraries_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM itineraries_raw))
UNION ALL SELECT 'flight_before_search', count(*) FILTER (WHERE sd IS NOT NULL AND fd IS NOT NULL AND fd < sd) FROM r
