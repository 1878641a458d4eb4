-- uses: invoice_rows
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS support
    FROM (SELECT DISTINCT doc_entry, product FROM invoice_rows
          WHERE quantity > 0 AND product IS NOT NULL)
)
SELECT a.product, b.product AS also_product, count(*) AS baskets,
       count(*) / a.support AS confidence,
       count(*) / a.support / (b.support / (SELECT count(DISTINCT doc_entry) FROM items)) AS lift
FROM items a JOIN items b ON a.doc_entry = b.doc_entry AND a.product <> b.product
GROUP BY a.product, b.product, a.support, b.support
HAVING count(*) >= 5
