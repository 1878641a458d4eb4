-- uses: load_rates document_headers
WITH in_usd AS (
    SELECT doc_date AS cal_date, count(*) AS invoices FROM document_headers
    WHERE doc_type = 'INVOICE' AND currency = 'USD' GROUP BY 1
), every_day AS (
    SELECT unnest(generate_series(min(cal_date), max(cal_date), INTERVAL 1 DAY))::DATE AS cal_date
    FROM (SELECT cal_date FROM in_usd UNION SELECT cal_date FROM load_rates)
), marked AS (
    SELECT cal_date, invoices,
           CASE WHEN id_date IS NULL THEN 'absent' WHEN tc_usd_crc IS NULL THEN 'no_rate'
                WHEN tc_usd_crc = 0 THEN 'zero' ELSE 'usable' END AS status,
           cal_date - row_number() OVER (PARTITION BY status ORDER BY cal_date)::INT AS run
    FROM every_day LEFT JOIN load_rates USING (cal_date) LEFT JOIN in_usd USING (cal_date)
)
SELECT min(cal_date) AS first_day, max(cal_date) AS last_day, status, count(*)::INT AS days,
       coalesce(sum(invoices), 0)::BIGINT AS usd_invoices
FROM marked
GROUP BY status, run
