-- uses: load_erp
SELECT *, invoiced - credited - quarantined - amount_dropped - loaded AS difference
FROM (SELECT coalesce(currency, 'NONE') AS currency,
             coalesce(sum(invoiced), 0) AS invoiced, coalesce(sum(credited), 0) AS credited,
             coalesce(sum(quarantined), 0) AS quarantined,
             coalesce(sum(amount_dropped), 0) AS amount_dropped, coalesce(sum(loaded), 0) AS loaded
      FROM (SELECT currency, line_total AS invoiced FROM invoice_rows
            UNION ALL BY NAME SELECT currency, line_total AS credited FROM credit_rows
            UNION ALL BY NAME SELECT currency, amount AS quarantined FROM judged_net_sales
                              WHERE refused
            UNION ALL BY NAME SELECT currency, amount AS amount_dropped FROM judged_net_sales
                              WHERE unknown_currency AND NOT refused
            UNION ALL BY NAME SELECT currency, coalesce(total_usd, total_crc) AS loaded
                              FROM load_erp WHERE currency IS NOT NULL)
      GROUP BY 1)
