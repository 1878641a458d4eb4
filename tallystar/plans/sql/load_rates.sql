-- uses: stream_rate_upserts
SELECT id_date, cal_date, year(cal_date)::INT AS year, month(cal_date)::TINYINT AS month,
       day(cal_date)::TINYINT AS day, quarter(cal_date)::TINYINT AS quarter,
       monthname(cal_date) AS month_name, tc_usd_crc
FROM stream_rate_upserts
