-- uses: net_sales_crc
SELECT d.*, cal_date AS rate_date, tc_usd_crc,
       native_crc::DOUBLE + native_usd::DOUBLE * tc_usd_crc::DOUBLE AS all_in_crc,
       native_usd::DOUBLE + native_crc::DOUBLE / tc_usd_crc::DOUBLE AS all_in_usd
FROM (SELECT doc_date, sum(if(currency = 'USD', amount, 0)) AS native_usd,
             sum(if(currency = 'CRC', amount, 0)) AS native_crc
      FROM net_sales_crc
      WHERE currency IN ('USD', 'CRC') AND abs(amount) < 1000000000000000 GROUP BY 1) d
ASOF LEFT JOIN (FROM load_rates WHERE tc_usd_crc > 0) ON doc_date >= cal_date
