-- uses: invoice_rows linked_credits
SELECT doc_type, doc_entry, line_num, doc_num, doc_date, card_code, slp_code, doc_cur, item_code,
       quantity, line_total AS amount, NULL::BIGINT AS base_entry, NULL::INT AS base_line,
       NULL::BIGINT AS base_doc_num, NULL::DATE AS base_doc_date
FROM invoice_rows
UNION ALL
SELECT doc_type, c.doc_entry, line_num, c.doc_num, c.doc_date, c.card_code, c.slp_code, c.doc_cur,
       item_code, -quantity, -line_total, base_entry, base_line, i.doc_num, i.doc_date
FROM linked_credits c LEFT JOIN erp_invoices i ON i.doc_entry = c.base_entry
