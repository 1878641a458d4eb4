-- The rows of the readable sales files whose values all fit the warehouse.
-- uses: sales_entries
SELECT * FROM sales_entries
WHERE readable
QUALIFY bool_and(entry_no = 0 OR coalesce(
    length(trim(item, $spaces)) <= 50 AND abs(units) < 1000000000000000
    AND abs(round(usd, 6)) < 1000000000000000, false)) OVER (PARTITION BY file_id)
