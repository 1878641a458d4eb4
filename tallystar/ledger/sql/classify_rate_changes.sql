-- uses: rate_rows
SELECT *, action = 'update' AND old_rate IS DISTINCT FROM new_rate AS changed
FROM (SELECT batch_no, cal_date,
             if(row_number() OVER history = 1, 'insert', 'update') AS action,
             lag(tc_usd_crc) OVER history AS old_rate, tc_usd_crc AS new_rate
      FROM (SELECT * FROM rate_rows
            QUALIFY row_number() OVER (PARTITION BY batch_no, cal_date ORDER BY row_no) = 1)
      WINDOW history AS (PARTITION BY cal_date ORDER BY batch_no))
