-- uses: load_warehouse
SELECT source_system, make_date(id_date // 10000, id_date // 100 % 100, 1) AS month, product,
       count(*) AS facts, sum(quantity) AS quantity, coalesce(sum(total_usd), 0) AS total_usd,
       coalesce(sum(total_crc), 0) AS total_crc
FROM load_warehouse
GROUP BY ALL
