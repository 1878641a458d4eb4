-- uses: credit_rows
SELECT c.doc_entry AS credit_entry, i.doc_entry AS invoice_entry, i.card_code,
       (epoch_us(c.posted_at) - epoch_us(i.posted_at)) // 60000000 AS minutes_later,
       count(*) AS credit_lines, coalesce(sum(line_total), 0) AS credited
FROM credit_rows c JOIN erp_invoices i ON i.doc_entry = base_entry
WHERE c.posted_at BETWEEN i.posted_at AND i.posted_at + INTERVAL 72 HOUR
GROUP BY 1, 2, 3, 4
