-- uses: invoice_rows
SELECT doc_entry, line_num, product, currency, price AS unit_price,
       median(price) OVER peers AS median_price
FROM invoice_rows
WHERE quantity > 0 AND line_total > 0 AND product IS NOT NULL AND currency IS NOT NULL
WINDOW peers AS (PARTITION BY product, currency)
QUALIFY count(*) OVER peers >= 5 AND (price > 5 * median_price OR median_price > 5 * price)
