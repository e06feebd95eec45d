-- One row per physical flight with the latest known value of each of its times and its aircraft.
WITH {cleaned},
segments AS (
  SELECT legId, searchDate,
    unnest(string_split(segmentsDepartureTimeEpochSeconds, '||')) AS departure_epoch,
    generate_subscripts(string_split(segmentsDepartureTimeEpochSeconds, '||'), 1) AS i,
    string_split(segmentsAirlineCode, '||') AS airlines, string_split(segmentsDepartureAirportCode, '||') AS departs,
    string_split(segmentsArrivalAirportCode, '||') AS arrives, string_split(segmentsDepartureTimeRaw, '||') AS departure_times,
    string_split(segmentsArrivalTimeRaw, '||') AS arrival_times, string_split(segmentsEquipmentDescription, '||') AS equipments
  FROM cleaned
),
flown AS (
  SELECT airlines[i] AS airline_code, departs[i] AS departure_airport, arrives[i] AS arrival_airport, departure_epoch, searchDate, legId,
    nullif(departure_times[i], '') AS departure_time, nullif(arrival_times[i], '') AS arrival_time, nullif(equipments[i], '') AS equipment
  FROM segments
  WHERE airlines[i] <> '' AND departs[i] <> '' AND arrives[i] <> '' AND departure_epoch <> ''
)
SELECT airline_code, departure_airport, arrival_airport, departure_epoch,
  min(searchDate) AS first_search_date, max(searchDate) AS last_search_date, count(DISTINCT legId) AS legs,
  first(departure_time ORDER BY searchDate DESC, departure_time) FILTER (departure_time IS NOT NULL) AS departure_time,
  first(arrival_time ORDER BY searchDate DESC, arrival_time) FILTER (arrival_time IS NOT NULL) AS arrival_time,
  first(equipment ORDER BY searchDate DESC, equipment) FILTER (equipment IS NOT NULL) AS equipment
FROM flown GROUP BY ALL
