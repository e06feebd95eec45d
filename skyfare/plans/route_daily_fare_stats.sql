-- Fare statistics per route and flight date.
WITH {cleaned},
{fact}
SELECT flightDate, startingAirport, destinationAirport, count(*)::BIGINT AS observations,
  count(DISTINCT legId)::BIGINT AS distinct_legs, count(totalFare)::BIGINT AS fares_seen,
  min(totalFare) AS min_fare, avg(totalFare) AS avg_fare, max(totalFare) AS max_fare,
  avg(seatsRemaining) AS avg_seats_remaining
FROM fact GROUP BY ALL
