-- uses: facts_at_day_rate
SELECT * EXCLUDE (tc_usd_crc, at_rate)
         REPLACE (coalesce(nullif(total_crc, 0), at_rate, total_crc) AS total_crc)
FROM facts_at_day_rate
