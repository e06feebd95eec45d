-- Segments per aircraft description.
WITH {cleaned},
pos AS (
  SELECT startingAirport, destinationAirport, legId, totalFare, i,
    string_split(segmentsDepartureTimeEpochSeconds, '||') AS a_0, string_split(segmentsDepartureTimeRaw, '||') AS a_1, string_split(segmentsArrivalTimeEpochSeconds, '||') AS a_2, string_split(segmentsArrivalTimeRaw, '||') AS a_3, string_split(segmentsArrivalAirportCode, '||') AS a_4, string_split(segmentsDepartureAirportCode, '||') AS a_5, string_split(segmentsAirlineName, '||') AS a_6, string_split(segmentsAirlineCode, '||') AS a_7, string_split(segmentsEquipmentDescription, '||') AS a_8, string_split(segmentsDurationInSeconds, '||') AS a_9, string_split(segmentsDistance, '||') AS a_10, string_split(segmentsCabinCode, '||') AS a_11
  FROM cleaned, generate_series(1, len(string_split(segmentsDepartureTimeEpochSeconds, '||'))) AS t(i)
  WHERE segmentsDepartureTimeEpochSeconds IS NOT NULL
)
SELECT a_8[i] AS equipment, count(*)::BIGINT AS segments,
  count(DISTINCT CASE WHEN a_7[i] <> '' THEN a_7[i] END)::BIGINT AS distinct_carriers,
  avg(CASE WHEN regexp_full_match(a_9[i], '-?[0-9]+') THEN TRY_CAST(a_9[i] AS BIGINT) END) AS avg_duration_seconds
FROM pos WHERE a_8[i] IS NOT NULL GROUP BY 1
