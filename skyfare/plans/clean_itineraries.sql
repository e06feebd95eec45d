-- Cleaned itineraries: parsed dates, required values present, exact duplicates removed.
WITH {cleaned}
SELECT * FROM cleaned
