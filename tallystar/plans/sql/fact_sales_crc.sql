-- uses: facts_at_day_rate
SELECT * EXCLUDE (tc_usd_crc, at_rate), coalesce(total_crc, at_rate) AS total_crc_final
FROM facts_at_day_rate
WHERE id_date IN (SELECT id_date FROM load_rates
                  UNION SELECT strftime(month, '%Y%m%d')::INT FROM accepted_sales_entries)
