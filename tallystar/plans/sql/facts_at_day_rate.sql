-- Both sources' facts before the backfill, with the day's rate and the USD amount at that rate.
-- uses: load_erp load_json
SELECT f.*, tc_usd_crc, try_cast(round(try(total_usd * tc_usd_crc), 6) AS DECIMAL(21, 6)) AS at_rate
FROM (FROM load_erp UNION ALL FROM load_json) f LEFT JOIN load_rates USING (id_date)
