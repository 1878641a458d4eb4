-- uses: net_sales_crc load_json
SELECT month, product,
       CASE WHEN e.product IS NULL THEN 'json_only' WHEN j.product IS NULL THEN 'erp_only'
            ELSE 'both' END AS presence,
       erp_quantity, erp_crc, json_quantity, json_usd, json_crc
FROM (SELECT date_trunc('month', doc_date)::DATE AS month, product, sum(quantity) AS erp_quantity,
             sum(amount_crc) AS erp_crc
      FROM net_sales_crc WHERE product IS NOT NULL GROUP BY ALL) e
FULL JOIN (SELECT make_date(id_date // 10000, id_date // 100 % 100, 1) AS month, product,
                  sum(quantity) AS json_quantity, sum(total_usd) AS json_usd,
                  sum(total_crc) AS json_crc
           FROM load_json GROUP BY ALL) j USING (month, product)
