-- Fares more than three standard deviations from their route and date mean.
WITH {cleaned},
{fact},
p AS (SELECT * FROM fact WHERE totalFare IS NOT NULL),
s AS (SELECT flightDate, startingAirport, destinationAirport, count(*) AS n, avg(totalFare) AS m, stddev_pop(totalFare) AS sd FROM p GROUP BY ALL)
SELECT p.itinerary_sk, p.legId, p.searchDate, p.flightDate, p.startingAirport, p.destinationAirport, p.totalFare,
  s.m AS group_mean, s.sd AS group_stddev, (p.totalFare - s.m) / s.sd AS z_score
FROM p JOIN s USING (flightDate, startingAirport, destinationAirport)
WHERE s.n >= 5 AND s.sd > 0 AND abs(p.totalFare - s.m) > 3 * s.sd
