-- Credit lines with their headers and their stored links.
-- uses: document_headers
SELECT *, nullif(upper(trim(item_code, $spaces)), '') AS product,
       abs(line_total::DOUBLE / nullif(quantity, 0)::DOUBLE) AS price
FROM erp_credit_lines JOIN document_headers USING (doc_entry)
WHERE doc_type = 'CREDIT_NOTE'
