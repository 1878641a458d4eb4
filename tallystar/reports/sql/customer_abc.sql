-- uses: net_sales_crc
SELECT customer, row_number() OVER best AS position, sales_crc,
       sum(sales_crc) OVER best AS cumulative_crc,
       cumulative_crc::DOUBLE / (sum(sales_crc) OVER ())::DOUBLE AS cumulative_share,
       CASE WHEN cumulative_crc - sales_crc < 0.8 * sum(sales_crc) OVER () THEN 'A'
            WHEN cumulative_crc - sales_crc < 0.95 * sum(sales_crc) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT customer, sum(amount_crc) AS sales_crc FROM net_sales_crc GROUP BY 1)
WHERE customer IS NOT NULL AND sales_crc > 0
WINDOW best AS (ORDER BY sales_crc DESC, customer)
