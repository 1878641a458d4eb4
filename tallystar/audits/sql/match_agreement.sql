-- uses: match_credits
SELECT CASE WHEN m.base_entry IS NULL THEN 'unmatched'
            WHEN m.base_entry = c.base_entry AND m.base_line = c.base_line THEN 'same_line'
            WHEN m.base_entry = c.base_entry THEN 'same_invoice'
            WHEN last_day(base_doc_date) = last_day(i.doc_date) THEN 'same_month'
            ELSE 'other_month' END AS outcome,
       count(*) AS credit_lines, coalesce(sum(c.quantity), 0) AS quantity,
       count(*) / sum(count(*)) OVER () AS share
FROM credit_rows c
JOIN match_credits m USING (doc_entry, line_num)
JOIN invoice_rows i ON i.doc_entry = c.base_entry AND i.line_num = c.base_line
GROUP BY 1
