-- uses: credit_rows invoice_rows
WITH linked AS (
    SELECT *, if(base_line >= 0, base_line, line_num) AS target_line,
           sum(coalesce(quantity, 0)) OVER (PARTITION BY base_entry, target_line
                                            ORDER BY doc_entry, line_num) AS credited_so_far
    FROM credit_rows WHERE base_entry IS NOT NULL
)
SELECT c.doc_entry, c.line_num, base_entry, target_line,
       if(i.doc_entry IS NULL, 'no_target', concat_ws(',',
          if(c.item_code IS DISTINCT FROM i.item_code OR c.card_code IS DISTINCT FROM i.card_code
             OR c.slp_code IS DISTINCT FROM i.slp_code OR c.doc_cur IS DISTINCT FROM i.doc_cur,
             'key_mismatch', NULL),
          if(c.doc_date < i.doc_date, 'before_invoice', NULL),
          if(credited_so_far > coalesce(i.quantity, 0), 'over_credited', NULL))) AS faults,
       i.quantity AS invoiced, credited_so_far
FROM linked c LEFT JOIN invoice_rows i ON i.doc_entry = base_entry AND i.line_num = target_line
WHERE faults <> ''
