-- uses: first_list_entries
WITH buyers AS (
    SELECT DISTINCT *,
           (SELECT CASE WHEN avg((length(trim(u_ruta, $spaces)) = 2)::INT) >= 0.25 THEN 'u_ruta'
                        WHEN avg((length(trim(u_pais, $spaces)) = 2)::INT) >= 0.25 THEN 'u_pais' END
            FROM (SELECT DISTINCT * FROM erp_code_lists WHERE list_name = 'zone')) AS zone_column
    FROM erp_partners WHERE card_type = 'C'
)
SELECT *, CASE country_source WHEN 'customer' THEN own_country
                              WHEN 'zone' THEN zone_country END AS country_code
FROM (SELECT b.row_id, zone_column,
             CASE WHEN count(country) OVER () > 0 THEN 'customer'
                  WHEN zone_column IS NOT NULL THEN 'zone' ELSE 'none' END AS country_source,
             nullif(upper(trim(country, $spaces)), '') AS own_country,
             nullif(upper(trim(CASE zone_column WHEN 'u_ruta' THEN u_ruta
                                                WHEN 'u_pais' THEN u_pais END, $spaces)),
                    '') AS zone_country
      FROM buyers b LEFT JOIN first_list_entries z ON list_name = 'zone' AND z.code = u_zona)
