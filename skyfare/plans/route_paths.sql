-- Airport sequences between each origin and destination.
WITH {cleaned},
p AS (SELECT startingAirport, destinationAirport, legId, totalFare,
             list_concat(string_split(segmentsDepartureAirportCode, '||'), [string_split(segmentsArrivalAirportCode, '||')[-1]]) AS toks
      FROM cleaned WHERE segmentsDepartureAirportCode IS NOT NULL AND segmentsArrivalAirportCode IS NOT NULL)
SELECT startingAirport, destinationAirport, array_to_string(toks, '>') AS path, count(*)::BIGINT AS observations,
  count(DISTINCT legId)::BIGINT AS distinct_legs, CAST(max(len(toks)) - 2 AS INTEGER) AS stops, min(totalFare) AS min_fare
FROM p GROUP BY 1, 2, 3
