-- uses: rate_rows
SELECT strftime(cal_date, '%Y%m%d')::INT AS id_date, cal_date, tc_usd_crc, batch_no, row_no
FROM rate_rows
QUALIFY row_number() OVER (PARTITION BY cal_date ORDER BY batch_no DESC, row_no) = 1
