-- uses: small_dimensions first_list_entries
WITH kept AS (
    SELECT * FROM erp_partners
    WHERE card_type = 'C' AND upper(trim(card_code, $spaces)) NOT IN ('', 'AGG_JSON')
      AND length(card_code) <= 50 AND length(card_name) <= 200
    QUALIFY row_number() OVER (PARTITION BY upper(trim(card_code, $spaces)) ORDER BY row_id) = 1
)
SELECT (1 + row_number() OVER (ORDER BY k.row_id))::INT AS id_customer, card_code,
       card_name AS name, if(length(z.name) <= 100, z.name, NULL) AS zona,
       c.member_id AS id_country, upper(trim(c.code, $spaces)) AS country
FROM kept k
LEFT JOIN first_list_entries z ON z.list_name = 'zone' AND z.code = k.u_zona
LEFT JOIN small_dimensions c
       ON c.dimension = 'country' AND upper(trim(c.code, $spaces)) = upper(trim(k.country, $spaces))
UNION ALL
SELECT 1, 'AGG_JSON', 'Ventas agregadas JSON', 'AGG', NULL, NULL
