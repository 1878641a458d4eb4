-- uses: document_headers
SELECT doc_date, coalesce(currency, 'NONE') AS currency, count(DISTINCT doc_entry) AS invoices,
       coalesce(sum(line_total), 0) AS amount,
       count(DISTINCT doc_entry) FILTER (posted_at::DATE - doc_date > 7) AS late_invoices,
       coalesce(sum(line_total) FILTER (posted_at::DATE - doc_date > 7), 0) AS late_amount
FROM document_headers LEFT JOIN erp_invoice_lines USING (doc_entry)
WHERE doc_type = 'INVOICE' AND doc_date IS NOT NULL
GROUP BY 1, 2
