-- uses: classify_rate_changes backfill_crc infer_products
SELECT 'rate_inserts' AS metric, count(*) AS value FROM classify_rate_changes
WHERE action = 'insert'
UNION ALL SELECT 'rate_updates', count(*) FROM classify_rate_changes WHERE action = 'update'
UNION ALL SELECT 'invoice_lines', count(*) FROM invoice_rows
UNION ALL SELECT 'credit_lines', count(*) FROM credit_rows
UNION ALL SELECT 'net_rows', count(*) FROM net_sales
UNION ALL SELECT 'zero_nets', count(*) FROM net_groups WHERE quantity = 0 AND amount = 0
UNION ALL SELECT 'quarantined', count(*) FROM judged_net_sales WHERE refused
UNION ALL SELECT 'erp_facts', count(*) FROM load_erp
UNION ALL SELECT 'product_fallbacks', count(*) FROM judged_net_sales
          WHERE unknown_product AND NOT refused
UNION ALL SELECT 'unknown_currency', count(*) FROM load_erp WHERE currency IS NULL
UNION ALL SELECT 'json_files_rejected', count(DISTINCT file_id)
          FROM monthly_sales_files ANTI JOIN accepted_sales_entries USING (file_id)
UNION ALL SELECT 'json_facts', count(*) FROM load_json
UNION ALL SELECT 'products_inferred', count(*) FROM infer_products
UNION ALL SELECT 'converted', count(*) FROM backfill_crc
