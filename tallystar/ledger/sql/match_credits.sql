-- uses: credit_allocations
SELECT a.doc_entry, line_num, base_entry, base_line, doc_num AS base_doc_num,
       doc_date AS base_doc_date
FROM credit_allocations a LEFT JOIN erp_invoices i ON i.doc_entry = base_entry
