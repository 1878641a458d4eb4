-- uses: load_erp load_rates classify_rate_changes
SELECT id_date, first_rate, tc_usd_crc AS last_rate, count(*) AS facts,
       coalesce(sum(try_cast(round(try(total_usd * first_rate), 6) AS DECIMAL(21, 6))),
                0) AS booked_crc,
       sum(try_cast(round(try(total_usd * tc_usd_crc), 6) AS DECIMAL(21, 6)))
           - booked_crc AS difference
FROM (SELECT cal_date, first(new_rate ORDER BY batch_no) AS first_rate
      FROM classify_rate_changes WHERE new_rate <> 0 GROUP BY 1)
JOIN load_rates USING (cal_date)
JOIN load_erp USING (id_date)
WHERE total_usd IS NOT NULL AND first_rate IS DISTINCT FROM tc_usd_crc
GROUP BY 1, 2, 3
