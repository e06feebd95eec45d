-- Raw rows dropped by cleaning, with the first failing check.
SELECT *, CASE
  WHEN legId IS NULL THEN 'missing_legId'
  WHEN CASE WHEN regexp_full_match(trim(searchDate), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(trim(searchDate), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(trim(searchDate), '%Y-%m-%d') AS DATE) END IS NULL THEN 'bad_searchDate'
  WHEN CASE WHEN regexp_full_match(trim(flightDate), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(trim(flightDate), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(trim(flightDate), '%Y-%m-%d') AS DATE) END IS NULL THEN 'bad_flightDate'
  WHEN startingAirport IS NULL THEN 'missing_startingAirport'
  WHEN destinationAirport IS NULL THEN 'missing_destinationAirport'
  WHEN segmentsDepartureTimeRaw IS NULL OR segmentsArrivalTimeRaw IS NULL THEN 'missing_segment_times'
  WHEN segmentsArrivalAirportCode IS NULL OR segmentsDepartureAirportCode IS NULL THEN 'missing_segment_airports'
END AS reason
FROM itineraries_raw
WHERE legId IS NULL OR CASE WHEN regexp_full_match(trim(searchDate), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(trim(searchDate), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(trim(searchDate), '%Y-%m-%d') AS DATE) END IS NULL OR CASE WHEN regexp_full_match(trim(flightDate), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(trim(flightDate), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(trim(flightDate), '%Y-%m-%d') AS DATE) END IS NULL OR startingAirport IS NULL
   OR destinationAirport IS NULL OR segmentsDepartureTimeRaw IS NULL OR segmentsArrivalTimeRaw IS NULL
   OR segmentsArrivalAirportCode IS NULL OR segmentsDepartureAirportCode IS NULL
