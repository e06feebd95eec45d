-- Every distinct raw date text with its count and parsed value.
WITH t AS (
  SELECT 'searchDate' AS column_name, searchDate AS date_text, count(*) AS row_count FROM itineraries_raw GROUP BY 2
  UNION ALL
  SELECT 'flightDate', flightDate, count(*) FROM itineraries_raw GROUP BY 2
)
SELECT column_name, date_text, row_count, CASE WHEN regexp_full_match(trim(date_text), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(trim(date_text), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(trim(date_text), '%Y-%m-%d') AS DATE) END AS parsed_date,
       strftime(CASE WHEN regexp_full_match(trim(date_text), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(try_strptime(trim(date_text), '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(trim(date_text), '%Y-%m-%d') AS DATE) END, '%Y%m%d') AS date_key
FROM t
