-- uses: load_erp load_rates
WITH all_lines AS (
    SELECT item_code, whs_code FROM erp_invoice_lines
    UNION ALL SELECT item_code, whs_code FROM erp_credit_lines
), used_codes (dimension, code) AS (
    SELECT 'customer', customer FROM document_headers
    UNION ALL SELECT 'salesperson', slp_code::VARCHAR FROM document_headers
    UNION ALL SELECT 'product', upper(trim(item_code, $spaces)) FROM all_lines
    UNION ALL SELECT 'warehouse', upper(trim(whs_code, $spaces)) FROM all_lines
), misses (relation, value) AS (
    SELECT * FROM used_codes ANTI JOIN member_codes USING (dimension, code)
    UNION ALL SELECT 'invoice_header', doc_entry::VARCHAR
              FROM erp_invoice_lines ANTI JOIN erp_invoices USING (doc_entry)
    UNION ALL SELECT 'credit_header', doc_entry::VARCHAR
              FROM erp_credit_lines ANTI JOIN erp_credit_notes USING (doc_entry)
    UNION ALL SELECT 'base_invoice', base_entry::VARCHAR
              FROM erp_credit_lines ANTI JOIN erp_invoices i ON i.doc_entry = base_entry
    UNION ALL SELECT 'calendar', id_date::VARCHAR FROM load_erp ANTI JOIN load_rates USING (id_date)
)
SELECT relation, value, count(*) AS occurrences FROM misses WHERE value <> '' GROUP BY ALL
