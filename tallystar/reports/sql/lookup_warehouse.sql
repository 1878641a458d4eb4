-- uses: invoice_rows credit_rows master_codes
SELECT coalesce(member_id, 0) AS id_warehouse, date_trunc('month', doc_date)::DATE AS month,
       coalesce(code, 'UNK') AS warehouse, count(*) AS lines, count(*) - count(code) AS defaulted,
       coalesce(sum(quantity) FILTER (doc_type = 'INVOICE'), 0) AS shipped,
       coalesce(sum(quantity) FILTER (doc_type = 'CREDIT_NOTE'), 0) AS returned,
       shipped - returned AS net_quantity
FROM (FROM invoice_rows UNION ALL BY NAME FROM credit_rows)
LEFT JOIN master_codes ON dimension = 'warehouse' AND code = upper(trim(whs_code, $spaces))
WHERE doc_date IS NOT NULL
GROUP BY 1, 2, 3
