-- uses: first_list_entries
WITH labelled AS (
    SELECT p.row_id, item_code, trim(item_name, $spaces) AS name,
           trim(coalesce(b.name, u_marca, ''), $spaces) AS brand
    FROM erp_products p LEFT JOIN first_list_entries b ON list_name = 'brand' AND b.code = u_marca
), named AS (
    SELECT * FROM labelled
    WHERE trim(item_code, $spaces) <> '' AND length(item_code) <= 50 AND length(name) <= 200
      AND length(brand) <= 100
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY row_id) = 1
), coded AS (
    SELECT * FROM named
    QUALIFY row_number() OVER (PARTITION BY upper(trim(item_code, $spaces)) ORDER BY row_id) = 1
)
SELECT row_number() OVER (ORDER BY row_id)::INT AS id_product, item_code, name, brand FROM coded
