-- Length agreement of each packed list with the driving list.
WITH {cleaned},
c AS (SELECT *, len(string_split(segmentsDepartureTimeEpochSeconds, '||')) AS n FROM cleaned WHERE segmentsDepartureTimeEpochSeconds IS NOT NULL)
SELECT 'segmentsDepartureTimeRaw' AS column_name, count(*) FILTER (WHERE segmentsDepartureTimeRaw IS NULL)::BIGINT AS rows_null, count(*) FILTER (WHERE len(string_split(segmentsDepartureTimeRaw, '||')) < n)::BIGINT AS rows_shorter, count(*) FILTER (WHERE len(string_split(segmentsDepartureTimeRaw, '||')) > n)::BIGINT AS rows_longer, count(*) FILTER (WHERE len(string_split(segmentsDepartureTimeRaw, '||')) = n)::BIGINT AS rows_equal FROM c
UNION ALL
SELECT 'segmentsArrivalTimeEpochSeconds' AS column_name, count(*) FILTER (WHERE segmentsArrivalTimeEpochSeconds IS NULL)::BIGINT AS rows_null, count(*) FILTER (WHERE len(string_split(segmentsArrivalTimeEpochSeconds, '||')) < n)::BIGINT AS rows_shorter, count(*) FILTER (WHERE len(string_split(segmentsArrivalTimeEpochSeconds, '||')) > n)::BIGINT AS rows_longer, count(*) FILTER (WHERE len(string_split(segmentsArrivalTimeEpochSeconds, '||')) = n)::BIGINT AS rows_equal FROM c
UNION ALL
SELECT 'segmentsArrivalTimeRaw' AS column_name, count(*) FILTER (WHERE segmentsArrivalTimeRaw IS NULL)::BIGINT AS rows_null, count(*) FILTER (WHERE len(string_split(segmentsArrivalTimeRaw, '||')) < n)::BIGINT AS rows_shorter, count(*) FILTER (WHERE len(string_split(segmentsArrivalTimeRaw, '||')) > n)::BIGINT AS rows_longer, count(*) FILTER (WHERE len(string_split(segmentsArrivalTimeRaw, '||')) = n)::BIGINT AS rows_equal FROM c
UNION ALL
SELECT 'segmentsArrivalAirportCode' AS column_name, count(*) FILTER (WHERE segmentsArrivalAirportCode IS NULL)::BIGINT AS rows_null, count(*) FILTER (WHERE len(string_split(segmentsArrivalAirportCode, '||')) < n)::BIGINT AS rows_shorter, count(*) FILTER (WHERE len(string_split(segmentsArrivalAirportCode, '||')) > n)::BIGINT AS rows_longer, count(*) FILTER (WHERE len(string_split(segmentsArrivalAirportCode, '||')) = n)::BIGINT AS rows_equal FROM c
UNION ALL
SELECT 'segmentsDepartureAirportCode' AS column_name, count(*) FILTER (WHERE segmentsDepartureAirportCode IS NULL)::BIGINT AS rows_null, count(*) FILTER (WHERE len(string_split(segmentsDepartureAirportCode, '||')) < n)::BIGINT AS rows_shorter, count(*) FILTER (WHERE len(string_split(segmentsDepartureAirportCode, '||')) > n)::BIGINT AS rows_longer, count(*) FILTER (WHERE len(string_split(segmentsDepartureAirportCode, '||')) = n)::BIGINT AS rows_equal FROM c
UNION ALL
SELECT 'segmentsAirlineName' AS column_name, count(*) FILTER (WHERE segmentsAirlineName IS NULL)::BIGINT AS rows_null, count(*) FILTER (WHERE len(string_split(segmentsAirlineName, '||')) < n)::BIGINT AS rows_shorter, count(*) FILTER (WHERE len(string_split(segmentsAirlineName, '||')) > n)::BIGINT AS rows_longer, count(*) FILTER (WHERE len(string_split(segmentsAirlineName, '||')) = n)::BIGINT AS rows_equal FROM c
UNION ALL
SELECT 'segmentsAirlineCode' AS column_name, count(*) FILTER (WHERE segmentsAirlineCode IS NULL)::BIGINT AS rows_null, count(*) FILTER (WHERE len(string_split(segmentsAirlineCode, '||')) < n)::BIGINT AS rows_shorter, count(*) FILTER (WHERE len(string_split(segmentsAirlineCode, '||')) > n)::BIGINT AS rows_longer, count(*) FILTER (WHERE len(string_split(segmentsAirlineCode, '||')) = n)::BIGINT AS rows_equal FROM c
UNION ALL
SELECT 'segmentsEquipmentDescription' AS column_name, count(*) FILTER (WHERE segmentsEquipmentDescription IS NULL)::BIGINT AS rows_null, count(*) FILTER (WHERE len(string_split(segmentsEquipmentDescription, '||')) < n)::BIGINT AS rows_shorter, count(*) FILTER (WHERE len(string_split(segmentsEquipmentDescription, '||')) > n)::BIGINT AS rows_longer, count(*) FILTER (WHERE len(string_split(segmentsEquipmentDescription, '||')) = n)::BIGINT AS rows_equal FROM c
UNION ALL
SELECT 'segmentsDurationInSeconds' AS column_name, count(*) FILTER (WHERE segmentsDurationInSeconds IS NULL)::BIGINT AS rows_null, count(*) FILTER (WHERE len(string_split(segmentsDurationInSeconds, '||')) < n)::BIGINT AS rows_shorter, count(*) FILTER (WHERE len(string_split(segmentsDurationInSeconds, '||')) > n)::BIGINT AS rows_longer, count(*) FILTER (WHERE len(string_split(segmentsDurationInSeconds, '||')) = n)::BIGINT AS rows_equal FROM c
UNION ALL
SELECT 'segmentsDistance' AS column_name, count(*) FILTER (WHERE segmentsDistance IS NULL)::BIGINT AS rows_null, count(*) FILTER (WHERE len(string_split(segmentsDistance, '||')) < n)::BIGINT AS rows_shorter, count(*) FILTER (WHERE len(string_split(segmentsDistance, '||')) > n)::BIGINT AS rows_longer, count(*) FILTER (WHERE len(string_split(segmentsDistance, '||')) = n)::BIGINT AS rows_equal FROM c
UNION ALL
SELECT 'segmentsCabinCode' AS column_name, count(*) FILTER (WHERE segmentsCabinCode IS NULL)::BIGINT AS rows_null, count(*) FILTER (WHERE len(string_split(segmentsCabinCode, '||')) < n)::BIGINT AS rows_shorter, count(*) FILTER (WHERE len(string_split(segmentsCabinCode, '||')) > n)::BIGINT AS rows_longer, count(*) FILTER (WHERE len(string_split(segmentsCabinCode, '||')) = n)::BIGINT AS rows_equal FROM c
