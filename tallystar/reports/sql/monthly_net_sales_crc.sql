-- uses: fact_sales_crc
SELECT id_date // 10000 AS year, id_date // 100 % 100 AS month, source_system, count(*) AS facts,
       count(*) - count(total_crc_final) AS unpriced, sum(quantity) AS quantity,
       coalesce(sum(total_usd), 0) AS total_usd,
       coalesce(sum(total_crc_final), 0) AS total_crc_final
FROM fact_sales_crc
GROUP BY ALL
