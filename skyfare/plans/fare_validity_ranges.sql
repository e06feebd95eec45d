-- Runs of equal daily fare as validity ranges.
WITH {cleaned},
{fact},
daily AS (
  SELECT legId, flightDate, startingAirport, destinationAirport, searchDate, count(*) AS day_rows, min(totalFare) AS day_min, max(totalFare) AS day_max
  FROM fact GROUP BY ALL
),
p AS (SELECT legId, flightDate, startingAirport, destinationAirport, searchDate, day_min AS fare FROM daily WHERE day_min IS NOT NULL),
c AS (SELECT *, CASE WHEN lag(fare) OVER (PARTITION BY legId, flightDate, startingAirport, destinationAirport ORDER BY searchDate) = fare THEN 0 ELSE 1 END AS chg FROM p),
r AS (SELECT *, sum(chg) OVER (PARTITION BY legId, flightDate, startingAirport, destinationAirport ORDER BY searchDate) AS run FROM c),
g AS (SELECT legId, flightDate, startingAirport, destinationAirport, run, min(searchDate) AS valid_from, any_value(fare) AS fare, count(*)::BIGINT AS observation_days FROM r GROUP BY ALL)
SELECT legId, flightDate, startingAirport, destinationAirport, valid_from, lead(valid_from) OVER (PARTITION BY legId, flightDate, startingAirport, destinationAirport ORDER BY valid_from) AS valid_to, fare, observation_days,
  lead(valid_from) OVER (PARTITION BY legId, flightDate, startingAirport, destinationAirport ORDER BY valid_from) IS NULL AS is_current
FROM g
