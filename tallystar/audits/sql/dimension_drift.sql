SELECT dimension, upper(trim(raw_code, $spaces)) AS code, attribute,
       first(trim(value, $spaces) ORDER BY row_id) AS old_value,
       last(trim(value, $spaces) ORDER BY row_id) AS new_value, count(DISTINCT row_id) AS versions
FROM (SELECT 'customer' AS dimension, card_code AS raw_code, row_id,
             unnest(['card_name', 'u_zona', 'country']) AS attribute,
             unnest([card_name, u_zona, country]) AS value
      FROM erp_partners WHERE card_type = 'C'
      UNION ALL
      SELECT 'product', item_code, row_id, unnest(['item_name', 'u_marca']),
             unnest([item_name, u_marca])
      FROM erp_products)
WHERE code <> ''
GROUP BY 1, 2, 3
HAVING old_value IS DISTINCT FROM new_value
