-- Net lines, zero ones included.
-- uses: union_documents
SELECT coalesce(base_entry, d.doc_entry) AS doc_entry,
       if(base_entry IS NOT NULL AND base_line >= 0, base_line, d.line_num) AS line_num,
       item_code, card_code, slp_code, doc_cur,
       doc_type = 'CREDIT_NOTE' AND base_entry IS NULL AS unlinked_credit,
       min(coalesce(base_doc_date, d.doc_date)) AS doc_date,
       first(coalesce(base_doc_num, d.doc_num) ORDER BY doc_type DESC, d.doc_entry, d.line_num)
           FILTER (coalesce(base_doc_num, d.doc_num) IS NOT NULL) AS doc_num,
       sum(coalesce(d.quantity, 0)) AS quantity,
       sum(coalesce(d.amount, 0)) AS amount
FROM union_documents d
GROUP BY 1, 2, 3, 4, 5, 6, 7
