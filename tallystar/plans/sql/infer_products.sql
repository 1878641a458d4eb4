-- uses: load_json dim_products
SELECT ((SELECT count(*) FROM dim_products) + row_number() OVER (ORDER BY product))::INT
           AS id_product,
       product AS item_code, product AS name, 'AGG_JSON' AS brand, count(*) AS entries
FROM load_json
WHERE product NOT IN (SELECT upper(trim(p.item_code, $spaces)) FROM dim_products p)
GROUP BY product
