-- uses: net_sales_crc small_dimensions
SELECT *, rank() OVER (PARTITION BY quarter ORDER BY sales_crc DESC)::INT AS position
FROM (SELECT quarter, slp_code, name, coalesce(sum(amount_crc), 0) AS sales_crc,
             count(DISTINCT customer) FILTER (amount > 0) AS customers,
             count(DISTINCT customer) FILTER (amount > 0 AND first_day >= quarter) AS new_customers
      FROM (SELECT *, date_trunc('quarter', doc_date)::DATE AS quarter,
                   min(doc_date) FILTER (amount > 0) OVER (PARTITION BY customer) AS first_day
            FROM net_sales_crc)
      JOIN small_dimensions ON dimension = 'salesperson' AND code = slp_code::VARCHAR
      GROUP BY 1, 2, 3)
