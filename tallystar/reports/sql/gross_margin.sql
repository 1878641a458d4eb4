-- uses: monthly_product_sales
WITH costs AS (
    SELECT upper(trim(item_code, $spaces)) AS product,
           ((((2 * sum(avg_price) * 1000000)::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(30, 0)
            * 0.000001)::DECIMAL(21, 6) AS unit_cost
    FROM (SELECT DISTINCT * FROM erp_product_costs WHERE avg_price > 0) GROUP BY 1
)
SELECT year, product, quantity, sales_crc, unit_cost,
       round(quantity * unit_cost, 6)::DECIMAL(38, 6) AS cost_crc,
       sales_crc - cost_crc AS margin_crc,
       if(sales_crc > 0, margin_crc::DOUBLE / sales_crc::DOUBLE, NULL) AS margin_share
FROM (SELECT year(month)::INT AS year, product, sum(quantity) AS quantity,
             sum(sales_crc) AS sales_crc
      FROM monthly_product_sales GROUP BY ALL)
LEFT JOIN costs USING (product)
