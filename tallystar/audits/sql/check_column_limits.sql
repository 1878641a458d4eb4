WITH masters (table_name, row_id, names, texts, limits) AS (
    SELECT 'erp_partners', row_id, ['card_code', 'card_name'], [card_code, card_name], [50, 200]
    FROM erp_partners WHERE card_type = 'C'
    UNION
    SELECT 'erp_products', row_id, ['item_code', 'item_name'],
           [item_code, trim(item_name, $spaces)], [50, 200]
    FROM erp_products
    UNION
    SELECT 'erp_salespeople', row_id, ['slp_code', 'slp_name'], [slp_code::VARCHAR, slp_name],
           [50, 200]
    FROM erp_salespeople
    UNION
    SELECT 'erp_code_lists', row_id, ['code', 'name'], [code, name],
           if(list_name = 'country', [2, 100], [50, 200])
    FROM erp_code_lists WHERE list_name IN ('country', 'warehouse')
)
SELECT table_name, row_id, column_name,
       CASE WHEN text IS NULL THEN 'null'
            WHEN column_name LIKE '%code' AND trim(text, $spaces) = '' THEN 'blank'
            WHEN length(text) > max_chars THEN 'too_long' END AS problem,
       length(text)::INT AS chars, max_chars
FROM (SELECT *, unnest(names) AS column_name, unnest(texts) AS text, unnest(limits) AS max_chars
      FROM masters)
WHERE problem IS NOT NULL
