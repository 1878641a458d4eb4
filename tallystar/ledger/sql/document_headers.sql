-- Both kinds of header, with their codes also normalised.
SELECT *,
       nullif(upper(trim(card_code, $spaces)), '') AS customer,
       CASE upper(trim(doc_cur, $spaces))
           WHEN 'COL' THEN 'CRC' WHEN '' THEN NULL ELSE upper(trim(doc_cur, $spaces))
       END AS currency
FROM (SELECT 'INVOICE' AS doc_type, * FROM erp_invoices
      UNION ALL
      SELECT 'CREDIT_NOTE', * FROM erp_credit_notes)
