-- uses: price_outliers
SELECT product, currency, count(*) AS lines,
       regr_slope(ln(quantity::DOUBLE), ln(price)) AS elasticity,
       regr_intercept(ln(quantity::DOUBLE), ln(price)) AS intercept
FROM invoice_rows ANTI JOIN price_outliers USING (doc_entry, line_num)
WHERE quantity > 0 AND line_total > 0 AND product IS NOT NULL AND currency IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 20 AND count(DISTINCT quantity) > 1 AND max(price) > 1.015::DOUBLE * min(price)
