-- uses: load_warehouse
SELECT source_system, id_date,
       CASE WHEN tc_usd_crc IS NULL THEN 'no_rate' WHEN tc_usd_crc = 0 THEN 'zero_rate'
            WHEN total_crc = 0 THEN 'rounds_to_zero' ELSE 'out_of_range' END AS cause,
       count(*) AS facts, sum(total_usd) AS total_usd
FROM load_warehouse LEFT JOIN load_rates USING (id_date)
WHERE total_usd <> 0 AND coalesce(total_crc, 0) = 0
GROUP BY 1, 2, 3
