-- Cheapest return 1 to 14 days after each route and date's cheapest itinerary.
WITH {cleaned},
daily AS (
  SELECT legId, flightDate, startingAirport, destinationAirport, searchDate, min(totalFare) AS fare
  FROM cleaned WHERE totalFare IS NOT NULL GROUP BY ALL
),
latest AS (SELECT legId, flightDate, startingAirport AS a, destinationAirport AS b, arg_max(fare, searchDate) AS fare FROM daily GROUP BY ALL),
cheapest AS (SELECT * FROM latest QUALIFY row_number() OVER (PARTITION BY a, b, flightDate ORDER BY fare, legId) = 1)
SELECT o.a AS startingAirport, o.b AS destinationAirport, o.flightDate AS outbound_date, o.legId AS outbound_leg_id, o.fare AS outbound_fare,
  r.flightDate AS return_date, r.legId AS return_leg_id, r.fare AS return_fare, o.fare + r.fare AS total_fare,
  count(*) OVER (PARTITION BY o.a, o.b, o.flightDate) AS return_options
FROM cheapest o JOIN cheapest r ON r.a = o.b AND r.b = o.a AND r.flightDate BETWEEN o.flightDate + 1 AND o.flightDate + 14
QUALIFY row_number() OVER (PARTITION BY o.a, o.b, o.flightDate ORDER BY r.fare, r.flightDate) = 1
