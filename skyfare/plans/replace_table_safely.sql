-- The cleaned table as stored after a replace.
WITH {cleaned}
SELECT * FROM cleaned
