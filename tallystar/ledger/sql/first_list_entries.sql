-- The first row of each raw code in each code list.
SELECT * FROM erp_code_lists
QUALIFY row_number() OVER (PARTITION BY list_name, code ORDER BY row_id) = 1
