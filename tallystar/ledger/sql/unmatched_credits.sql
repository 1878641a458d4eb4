-- uses: credit_allocations credit_asof
SELECT doc_entry, line_num,
       CASE WHEN coalesce(abs(quantity), 0) <= 0.000001 OR coalesce(abs(line_total), 0) <= 0.0001
                THEN 'no_quantity_or_amount'
            WHEN card_code IS NULL OR item_code IS NULL OR doc_cur IS NULL THEN 'null_key'
            WHEN candidates = 0 THEN 'no_candidate'
            ELSE 'no_capacity' END AS reason,
       doc_date, card_code, doc_cur, item_code, quantity, line_total
FROM credit_rows
JOIN credit_allocations a USING (doc_entry, line_num)
JOIN credit_asof USING (doc_entry, line_num)
WHERE a.base_entry IS NULL
