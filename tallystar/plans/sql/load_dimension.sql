-- Each step carries all members so far and adds those of the next extract.
WITH RECURSIVE offered AS (
    SELECT 'customer' AS dimension, row_id, card_code AS code, card_name AS name, extract_no
    FROM erp_partners WHERE card_type = 'C'
    UNION
    SELECT 'product', row_id, item_code, trim(item_name, $spaces), extract_no FROM erp_products
), named AS (
    SELECT *, upper(trim(code, $spaces)) AS clean_code FROM offered
    WHERE clean_code <> '' AND length(code) <= 50 AND length(name) <= 200
    QUALIFY dimension = 'customer'
         OR row_number() OVER (PARTITION BY dimension, extract_no, name ORDER BY row_id) = 1
), survivors AS (
    SELECT dense_rank() OVER (ORDER BY extract_no) AS step, * FROM named
    QUALIFY row_number() OVER (PARTITION BY dimension, extract_no, clean_code ORDER BY row_id) = 1
), loaded AS (
    SELECT * FROM survivors WHERE step = 1
    UNION ALL (
        SELECT * REPLACE (step + 1 AS step) FROM loaded
        WHERE step < (SELECT max(step) FROM survivors)
        UNION ALL
        SELECT * FROM survivors s
        WHERE step = (SELECT max(step) + 1 FROM loaded)
          AND NOT EXISTS (FROM loaded m WHERE m.dimension = s.dimension
                                          AND m.clean_code = s.clean_code)
          AND NOT (dimension = 'product'
                   AND name IN (SELECT name FROM loaded WHERE dimension = 'product')))
)
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY extract_no, row_id)::INT AS member_id,
       code, name, extract_no
FROM loaded WHERE step = (SELECT max(step) FROM survivors)
