-- A fact keeps the first non-zero amount that a batch's rate gives it.
-- uses: load_erp load_rates classify_rate_changes
WITH priced AS (
    SELECT fact, id_date, total_usd, batch_no,
           try_cast(round(try(total_usd * new_rate), 6) AS DECIMAL(21, 6)) AS crc
    FROM (SELECT row_number() OVER () AS fact, * FROM load_erp WHERE total_usd IS NOT NULL)
    LEFT JOIN classify_rate_changes ON id_date = strftime(cal_date, '%Y%m%d')::INT
), settled AS (
    SELECT id_date, total_usd, coalesce(min_by(crc, batch_no) FILTER (crc <> 0), min(crc)) AS crc
    FROM priced GROUP BY fact, id_date, total_usd
)
SELECT id_date, count(*) AS facts, count(*) - count(crc) AS unconverted,
       sum(total_usd) AS total_usd, coalesce(sum(crc), 0) AS total_crc, tc_usd_crc AS final_rate
FROM settled LEFT JOIN load_rates USING (id_date)
GROUP BY ALL
