-- uses: monthly_product_sales
WITH filled AS (
    SELECT product, month, coalesce(sales_crc, 0) AS sales_crc
    FROM (SELECT product,
                 unnest(generate_series(min(s.month),
                                        (SELECT max(month) FROM monthly_product_sales),
                                        INTERVAL 1 MONTH))::DATE AS month
          FROM monthly_product_sales s GROUP BY product)
    LEFT JOIN monthly_product_sales USING (product, month)
)
SELECT *, lag(sales_crc) OVER history AS previous_month_crc,
       lag(sales_crc, 12) OVER history AS previous_year_crc,
       sum(sales_crc) OVER (PARTITION BY product, year(month) ORDER BY month) AS year_to_date_crc,
       if(previous_year_crc > 0,
          (sales_crc - previous_year_crc)::DOUBLE / previous_year_crc::DOUBLE,
          NULL) AS yearly_growth
FROM filled
WINDOW history AS (PARTITION BY product ORDER BY month)
