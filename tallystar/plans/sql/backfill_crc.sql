-- uses: facts_at_day_rate
SELECT source_system, source_doc_id, id_date, product, total_usd, tc_usd_crc, at_rate AS total_crc
FROM facts_at_day_rate f
WHERE coalesce(f.total_crc, 0) = 0 AND at_rate IS NOT NULL
