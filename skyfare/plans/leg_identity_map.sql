-- Smallest leg id of each group of ids that stand for the same flights.
WITH RECURSIVE {cleaned},
seen AS (
  SELECT DISTINCT legId, (segmentsDepartureTimeEpochSeconds, segmentsDepartureAirportCode, segmentsArrivalAirportCode, segmentsAirlineCode) AS flights
  FROM cleaned
  WHERE segmentsDepartureTimeEpochSeconds <> '' AND segmentsDepartureAirportCode <> '' AND segmentsArrivalAirportCode <> '' AND segmentsAirlineCode <> ''
),
links AS (SELECT DISTINCT a.legId AS a, b.legId AS b FROM seen a JOIN seen b ON a.flights = b.flights),
reached AS (
  SELECT DISTINCT legId AS a, legId AS b FROM cleaned
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
)
SELECT a AS legId, min(b) AS canonical_leg_id, count(*) AS group_size FROM reached GROUP BY a
