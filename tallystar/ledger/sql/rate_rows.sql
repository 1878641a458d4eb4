-- The rows of the official rate files that have a real day.
SELECT * FROM (
    SELECT batch_no, row_no,
           if(regexp_full_match(day, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d{4}/\d\d/\d\d'),
              try_strptime(day, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y/%m/%d'])::DATE,
              NULL) AS cal_date,
           if(regexp_full_match(rate, '[+-]?\d+(\.\d+)?'), try_cast(rate AS DECIMAL(18, 6)),
              NULL) AS tc_usd_crc
    FROM (SELECT *, trim(fecha, $spaces) AS day, trim(tipocambio_usd_crc, $spaces) AS rate
          FROM fx_rates))
WHERE year(cal_date) >= 1
