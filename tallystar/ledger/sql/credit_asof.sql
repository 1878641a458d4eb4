-- uses: invoice_rows credit_rows
SELECT c.doc_entry, c.line_num, c.price AS unit_price,
       count(i.doc_entry) OVER credit AS candidates,
       i.doc_entry AS base_entry, i.line_num AS base_line
FROM credit_rows c
LEFT JOIN (
    SELECT c.doc_entry AS credit_entry, c.line_num AS credit_line, i.doc_entry, i.line_num,
           i.doc_date
    FROM credit_rows c JOIN invoice_rows i USING (card_code, item_code, doc_cur)
    WHERE i.quantity > 0.000001
      AND (c.slp_code IS NULL OR c.slp_code = i.slp_code)
      AND (c.price IS NULL OR abs(i.price - c.price) <= greatest(1e-4, 1e-4 * c.price))
) i ON credit_entry = c.doc_entry AND credit_line = c.line_num
WINDOW credit AS (PARTITION BY c.doc_entry, c.line_num)
QUALIFY row_number() OVER (
    credit ORDER BY if(i.doc_date <= c.doc_date, i.doc_date, NULL) DESC NULLS LAST,
                    i.doc_date NULLS LAST, i.doc_entry, i.line_num) = 1
