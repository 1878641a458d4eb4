-- uses: fact_sales_crc
SELECT coalesce(b, '(all)') AS brand, coalesce(q, '(all)') AS quarter,
       coalesce(s, '(all)') AS source_system, count(*) AS facts,
       count(DISTINCT product) AS products, sum(quantity) AS quantity,
       coalesce(sum(total_crc_final), 0) AS sales_crc
FROM (SELECT coalesce(brand, 'AGG_JSON') AS b, source_system AS s, product, quantity,
             printf('%04d-Q%d', id_date // 10000, (id_date // 100 % 100 + 2) // 3) AS q,
             total_crc_final
      FROM fact_sales_crc LEFT JOIN dim_products ON upper(trim(item_code, $spaces)) = product)
GROUP BY CUBE (b, q, s)
HAVING count(*) > 0
