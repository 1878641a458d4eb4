-- uses: monthly_product_sales dim_products
SELECT month,
       row_number() OVER (PARTITION BY month ORDER BY sales_crc DESC, product)::INT AS position,
       product, name, quantity, sales_crc,
       sales_crc::DOUBLE / nullif(sum(sales_crc) OVER (PARTITION BY month), 0)::DOUBLE AS share
FROM monthly_product_sales LEFT JOIN dim_products ON upper(trim(item_code, $spaces)) = product
QUALIFY position <= 10
