-- uses: invoice_rows credit_rows
SELECT product, coalesce(sum(quantity) FILTER (doc_type = 'INVOICE'), 0) AS sold,
       coalesce(sum(quantity) FILTER (doc_type = 'CREDIT_NOTE'), 0) AS returned,
       returned::DOUBLE / nullif(sold, 0)::DOUBLE AS return_rate,
       median((l.doc_date - i.doc_date)::DOUBLE) AS median_days
FROM (FROM invoice_rows UNION ALL BY NAME FROM credit_rows) l
LEFT JOIN erp_invoices i ON i.doc_entry = base_entry
WHERE quantity > 0 AND product IS NOT NULL
GROUP BY product
