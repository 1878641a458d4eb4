-- Priced net sales per month and product.
-- uses: net_sales_crc
SELECT date_trunc('month', doc_date)::DATE AS month, product, sum(quantity) AS quantity,
       sum(amount_crc) AS sales_crc
FROM net_sales_crc
WHERE product IS NOT NULL AND amount_crc IS NOT NULL
GROUP BY ALL
