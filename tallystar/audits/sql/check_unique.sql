-- uses: rate_rows
SELECT rule, value, count(*) AS occurrences, count(DISTINCT row_id) AS distinct_rows
FROM (SELECT 'customer_code' AS rule, upper(trim(card_code, $spaces)) AS value, row_id
      FROM erp_partners WHERE card_type = 'C'
      UNION ALL SELECT 'product_code', upper(trim(item_code, $spaces)), row_id FROM erp_products
      UNION ALL SELECT 'product_name', trim(item_name, $spaces), row_id FROM erp_products
      UNION ALL SELECT 'salesperson_code', slp_code::VARCHAR, row_id FROM erp_salespeople
      UNION ALL SELECT 'list_code', list_name || ':' || nullif(upper(trim(code, $spaces)), ''),
                       row_id FROM erp_code_lists
      UNION ALL SELECT 'rate_date', batch_no || ':' || cal_date, row_no FROM rate_rows)
WHERE value <> ''
GROUP BY ALL
HAVING count(*) > 1
