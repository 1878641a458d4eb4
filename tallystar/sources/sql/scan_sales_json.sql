-- uses: sales_entries
SELECT file_id, block_no::INT AS block_no, entry_no::INT AS entry_no,
       if(entry_no = 0, 'empty_month', 'entry') AS status, month, item, quantity, unit_price
FROM sales_entries WHERE readable AND block_no > 0
UNION ALL
SELECT DISTINCT file_id, 0, 0, 'unreadable', NULL::DATE, NULL::VARCHAR, NULL::DOUBLE, NULL::DOUBLE
FROM sales_entries WHERE NOT readable
