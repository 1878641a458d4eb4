-- uses: accepted_sales_entries load_rates
SELECT file_id, strftime(e.month, '%Y%m%d')::INT AS id_date, 'C_JSON' AS customer, product,
       NULL::VARCHAR AS salesperson, 'UNK' AS warehouse, 'USD' AS currency,
       try_cast(units AS DECIMAL(21, 6)) AS quantity,
       try_cast(round(usd, 6) AS DECIMAL(21, 6)) AS total_usd,
       try_cast(round(try(usd * nullif(tc_usd_crc, 0)), 6) AS DECIMAL(21, 6)) AS total_crc,
       'AGG_VENTAS_USD_JSON' AS source_system,
       strftime(e.month, '%Y-%m-') || product AS source_doc_id
FROM accepted_sales_entries e LEFT JOIN load_rates ON cal_date = e.month
WHERE entry_no > 0
