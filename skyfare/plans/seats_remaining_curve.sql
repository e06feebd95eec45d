-- Remaining seats by days before departure.
WITH {cleaned},
{fact}
SELECT CAST(flightDate - searchDate AS INTEGER) AS days_ahead, count(*)::BIGINT AS observations,
  avg(seatsRemaining) AS avg_seats, count(*) FILTER (WHERE seatsRemaining < 10)::BIGINT AS low_seat_rows,
  (count(*) FILTER (WHERE seatsRemaining < 10)) / count(*) AS low_seat_share,
  count(*) FILTER (WHERE seatsRemaining = 0)::BIGINT AS sold_out_rows
FROM fact WHERE seatsRemaining IS NOT NULL GROUP BY ALL
