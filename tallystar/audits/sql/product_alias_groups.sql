WITH RECURSIVE named AS (
    SELECT DISTINCT upper(trim(item_code, $spaces)) AS product,
           nullif(trim(item_name, $spaces), '') AS name
    FROM erp_products WHERE product <> ''
), reach (product, other) AS (
    SELECT product, product FROM named
    UNION
    SELECT r.product, b.product
    FROM reach r JOIN named a ON a.product = r.other JOIN named b ON b.name = a.name
)
SELECT product, min(other) AS group_code, count(*) AS group_size FROM reach GROUP BY product
