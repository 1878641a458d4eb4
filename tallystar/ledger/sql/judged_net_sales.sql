-- Net sales with the outcome of each loading rule.
-- uses: coded_net_sales member_codes
SELECT *, null_date OR unknown_customer OR quantity_range OR amount_range
          OR NOT EXISTS (FROM member_codes WHERE dimension = 'product') AS refused
FROM (SELECT n.*, doc_date IS NULL AS null_date, c.code IS NULL AS unknown_customer,
             abs(quantity) >= 1000000000000000 AS quantity_range,
             abs(amount) >= 1000000000000000 AS amount_range,
             p.code IS NULL AS unknown_product,
             coalesce(currency NOT IN ('USD', 'CRC'), true) AS unknown_currency,
             s.code AS salesperson
      FROM coded_net_sales n
      LEFT JOIN member_codes c ON c.dimension = 'customer' AND c.code = customer
      LEFT JOIN member_codes p ON p.dimension = 'product' AND p.code = product
      LEFT JOIN member_codes s ON s.dimension = 'salesperson' AND s.code = slp_code::VARCHAR)
