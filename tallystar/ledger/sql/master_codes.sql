-- The key and normalised code of every member that comes from the ERP's masters.
-- uses: dim_customers dim_products small_dimensions
SELECT dimension, member_id, upper(trim(code, $spaces)) AS code
FROM (SELECT dimension, member_id, code FROM small_dimensions
      UNION ALL SELECT 'customer', id_customer, card_code FROM dim_customers
      UNION ALL SELECT 'product', id_product, item_code FROM dim_products)
