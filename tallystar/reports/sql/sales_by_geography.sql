-- uses: net_sales_crc dim_customers
SELECT CASE grouping(c, z) WHEN 0 THEN 'zone' WHEN 1 THEN 'country' ELSE 'year' END AS level, year,
       coalesce(c, '(all)') AS country, coalesce(z, '(all)') AS zona, count(*) AS net_rows,
       count(DISTINCT customer) AS customers, sum(quantity) AS quantity,
       coalesce(sum(amount_crc), 0) AS sales_crc
FROM (SELECT year(doc_date)::INT AS year, coalesce(country, '(unknown)') AS c,
             coalesce(zona, '(unknown)') AS z, customer, quantity, amount_crc
      FROM net_sales_crc LEFT JOIN dim_customers ON upper(trim(card_code, $spaces)) = customer)
GROUP BY year, ROLLUP (c, z)
