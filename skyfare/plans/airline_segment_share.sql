-- Carrier shares of segments per airport pair.
WITH {cleaned},
{fact},
seg_base AS (
  SELECT legId || '_' || strftime(searchDate, '%Y%m%d') || '_' || strftime(flightDate, '%Y%m%d') || '_' || startingAirport || '_' || destinationAirport AS itinerary_sk, legId, searchDate, flightDate, startingAirport, destinationAirport,
    string_split(segmentsDepartureTimeEpochSeconds, '||') AS a_0, string_split(segmentsDepartureTimeRaw, '||') AS a_1, string_split(segmentsArrivalTimeEpochSeconds, '||') AS a_2, string_split(segmentsArrivalTimeRaw, '||') AS a_3, string_split(segmentsArrivalAirportCode, '||') AS a_4, string_split(segmentsDepartureAirportCode, '||') AS a_5, string_split(segmentsAirlineName, '||') AS a_6, string_split(segmentsAirlineCode, '||') AS a_7, string_split(segmentsEquipmentDescription, '||') AS a_8, string_split(segmentsDurationInSeconds, '||') AS a_9, string_split(segmentsDistance, '||') AS a_10, string_split(segmentsCabinCode, '||') AS a_11
  FROM cleaned
  WHERE segmentsDepartureTimeEpochSeconds IS NOT NULL
),
segments AS (
  SELECT itinerary_sk, itinerary_sk || '_' || CAST(i - 1 AS VARCHAR) AS segment_sk,
    legId, searchDate, flightDate, startingAirport, destinationAirport, CAST(i - 1 AS BIGINT) AS segment_index,
    a_0[i] AS segmentDepartureTimeEpochSeconds, a_1[i] AS segmentDepartureTimeRaw, a_2[i] AS segmentArrivalTimeEpochSeconds, a_3[i] AS segmentArrivalTimeRaw, a_4[i] AS segmentArrivalAirportCode, a_5[i] AS segmentDepartureAirportCode, a_6[i] AS segmentAirlineName, a_7[i] AS segmentAirlineCode, a_8[i] AS segmentEquipmentDescription, a_9[i] AS segmentDurationInSeconds, a_10[i] AS segmentDistance, a_11[i] AS segmentCabinCode
  FROM seg_base, generate_series(1, len(a_0)) AS t(i)
),
c AS (SELECT segmentDepartureAirportCode, segmentArrivalAirportCode, segmentAirlineCode, count(*)::BIGINT AS segments,
             count(DISTINCT legId)::BIGINT AS distinct_legs FROM segments GROUP BY ALL)
SELECT *, segments / sum(segments) OVER (PARTITION BY segmentDepartureAirportCode, segmentArrivalAirportCode) AS share FROM c
