-- uses: coded_net_sales load_rates
SELECT doc_entry, line_num, unlinked_credit, doc_date, customer, product, slp_code, currency,
       quantity, amount,
       CASE currency
           WHEN 'CRC' THEN try_cast(amount AS DECIMAL(21, 6))
           WHEN 'USD' THEN try_cast(round(try(amount * tc_usd_crc), 6) AS DECIMAL(21, 6))
       END AS amount_crc
FROM coded_net_sales LEFT JOIN load_rates ON cal_date = doc_date
WHERE doc_date IS NOT NULL
