-- Invoice lines with their headers.
-- uses: document_headers
SELECT *, nullif(upper(trim(item_code, $spaces)), '') AS product,
       line_total::DOUBLE / nullif(quantity, 0)::DOUBLE AS price
FROM erp_invoice_lines JOIN document_headers USING (doc_entry)
WHERE doc_type = 'INVOICE'
