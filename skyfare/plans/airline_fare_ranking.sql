-- Carriers ranked by average fare per route.
WITH {cleaned},
c AS (SELECT startingAirport, destinationAirport, string_split(segmentsAirlineCode, '||')[1] AS carrier, totalFare FROM cleaned),
a AS (SELECT startingAirport, destinationAirport, carrier, count(*)::BIGINT AS observations, avg(totalFare) AS avg_fare
      FROM c WHERE carrier IS NOT NULL AND carrier <> '' AND totalFare IS NOT NULL GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY startingAirport, destinationAirport ORDER BY avg_fare) AS INTEGER) AS fare_rank FROM a
