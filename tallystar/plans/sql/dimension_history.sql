WITH offered AS (
    SELECT 'customer' AS dimension, upper(trim(card_code, $spaces)) AS code, row_id, extract_no,
           trim(card_name, $spaces) AS name, trim(u_zona, $spaces) AS u_zona,
           trim(country, $spaces) AS country, NULL AS u_marca
    FROM erp_partners WHERE card_type = 'C'
    UNION ALL
    SELECT 'product', upper(trim(item_code, $spaces)), row_id, extract_no,
           trim(item_name, $spaces), NULL, NULL, trim(u_marca, $spaces)
    FROM erp_products
), firsts AS (
    SELECT *, [name, u_zona, country, u_marca] AS attributes FROM offered WHERE code <> ''
    QUALIFY row_number() OVER (PARTITION BY dimension, code, extract_no ORDER BY row_id) = 1
), changed AS (
    SELECT * FROM firsts
    QUALIFY attributes IS DISTINCT FROM
        lag(attributes) OVER (PARTITION BY dimension, code ORDER BY extract_no)
)
SELECT dimension, code, row_number() OVER in_turn::INT AS version, name, u_zona, country, u_marca,
       extract_no AS from_extract, lead(extract_no) OVER in_turn AS to_extract
FROM changed
WINDOW in_turn AS (PARTITION BY dimension, code ORDER BY extract_no)
