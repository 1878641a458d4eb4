-- uses: accepted_sales_entries document_headers load_rates
SELECT strftime(cal_date, '%Y%m%d')::INT AS id_date, cal_date, year(cal_date)::INT AS year,
       month(cal_date)::TINYINT AS month, day(cal_date)::TINYINT AS day,
       quarter(cal_date)::TINYINT AS quarter, monthname(cal_date) AS month_name,
       NULL::DECIMAL(18, 6) AS tc_usd_crc,
       bool_or(feed = 'json') AS for_json, bool_or(feed = 'erp') AS for_erp
FROM (SELECT month AS cal_date, 'json' AS feed FROM accepted_sales_entries
      UNION SELECT doc_date, 'erp' FROM document_headers)
ANTI JOIN load_rates USING (cal_date)
WHERE cal_date IS NOT NULL
GROUP BY cal_date
