WITH offered AS (
    SELECT list_name AS dimension, row_id, code, name FROM erp_code_lists
    WHERE list_name IN ('warehouse', 'country')
    UNION ALL
    SELECT 'salesperson', row_id, slp_code::VARCHAR, slp_name FROM erp_salespeople
), kept AS (
    SELECT * FROM offered
    WHERE trim(code, $spaces) <> ''
      AND length(code) <= if(dimension = 'country', 2, 50)
      AND length(name) <= if(dimension = 'country', 100, 200)
      AND NOT (dimension = 'warehouse' AND upper(trim(code, $spaces)) = 'UNK')
    QUALIFY row_number() OVER (PARTITION BY dimension, upper(trim(code, $spaces))
                               ORDER BY row_id) = 1
)
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY row_id)::INT AS member_id,
       code, name
FROM kept
UNION ALL
VALUES ('warehouse', 0, 'UNK', 'Bodega Desconocida'),
       ('currency', 1, 'USD', 'US Dollar'),
       ('currency', 2, 'CRC', 'Costa Rican Colón')
