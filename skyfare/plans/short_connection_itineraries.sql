-- Cleaned rows with a connection under 45 minutes.
WITH {cleaned},
x AS (SELECT *, string_split(segmentsDepartureTimeEpochSeconds, '||') AS a0,
             string_split(segmentsArrivalTimeEpochSeconds, '||') AS a2,
             string_split(segmentsArrivalAirportCode, '||') AS a4,
             len(string_split(segmentsDepartureTimeEpochSeconds, '||')) AS n FROM cleaned),
l AS (
  SELECT x.*, list_sort(list_filter(list_transform(range(1, n), lambda i: {'m': (CASE WHEN regexp_full_match(a0[i + 1], '-?[0-9]+') THEN TRY_CAST(a0[i + 1] AS BIGINT) END
       - CASE WHEN regexp_full_match(a2[i], '-?[0-9]+') THEN TRY_CAST(a2[i] AS BIGINT) END) / 60.0, 'p': i, 'a': a4[i]}), lambda s: s.m IS NOT NULL)) AS ls
  FROM x WHERE n >= 2
)
SELECT legId, searchDate, flightDate, startingAirport, destinationAirport, totalFare,
  ls[1].m AS min_layover_minutes, ls[1].a AS connection_airport
FROM l WHERE ls[1].m < 45
