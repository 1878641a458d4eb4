-- uses: net_sales_crc
WITH bought AS (
    SELECT *, date_trunc('month', min(doc_date) OVER (PARTITION BY customer))::DATE AS cohort
    FROM net_sales_crc WHERE customer IS NOT NULL AND amount > 0
)
SELECT cohort, date_diff('month', cohort, doc_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer) AS active_customers, active_customers / cohort_size AS retention,
       coalesce(sum(amount_crc), 0) AS sales_crc
FROM bought
JOIN (SELECT cohort, count(DISTINCT customer) AS cohort_size FROM bought GROUP BY 1) USING (cohort)
GROUP BY 1, 2, 3
