-- The raw table read back by name: every row and column.
SELECT * FROM itineraries_raw
