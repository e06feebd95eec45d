-- Missing, unseen and shifted values of the delivered updates against the raw extract, per column.
WITH delivered AS (
  SELECT DISTINCT ON (update_id) * EXCLUDE (update_id, arrival_ts) FROM fare_updates
),
cells AS (
  SELECT column_name, value, 1 AS history, 0 AS delivery
  FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM itineraries_raw) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT column_name, value, 0, 1
  FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM delivered) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
counts AS (
  SELECT column_name, value, sum(history) AS history, sum(delivery) AS delivery FROM cells GROUP BY ALL
),
shares AS (
  SELECT column_name,
    sum(history) FILTER (value IS NULL) / sum(history) AS history_null_share,
    sum(delivery) FILTER (value IS NULL) / sum(delivery) AS delivery_null_share,
    sum(delivery) FILTER (value IS NOT NULL AND history = 0) / sum(delivery) FILTER (value IS NOT NULL) AS unseen_share
  FROM counts GROUP BY column_name
),
steps AS (
  SELECT column_name,
    sum(history) OVER upto / sum(history) OVER whole - sum(delivery) OVER upto / sum(delivery) OVER whole AS gap
  FROM counts
  WHERE value IS NOT NULL AND column_name IN ('elapsedDays', 'baseFare', 'totalFare', 'seatsRemaining', 'totalTravelDistance')
  WINDOW upto AS (PARTITION BY column_name ORDER BY CAST(value AS DOUBLE)), whole AS (PARTITION BY column_name)
)
SELECT column_name, coalesce(history_null_share, 0) AS history_null_share, coalesce(delivery_null_share, 0) AS delivery_null_share,
  coalesce(unseen_share, 0) AS unseen_share, max(abs(gap)) AS drift
FROM shares LEFT JOIN steps USING (column_name) GROUP BY ALL
