-- uses: fact_json_sales
SELECT make_date(id_date // 10000, id_date // 100 % 100, 1) AS month, product,
       count(DISTINCT file_id) AS files, count(*) AS facts, sum(quantity) AS quantity,
       sum(total_usd) AS total_usd, sum(total_crc) AS total_crc
FROM fact_json_sales
GROUP BY ALL
