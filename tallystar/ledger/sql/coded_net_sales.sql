-- Net sales with their codes also normalised.
-- uses: net_sales
SELECT *,
       nullif(upper(trim(card_code, $spaces)), '') AS customer,
       nullif(upper(trim(item_code, $spaces)), '') AS product,
       CASE upper(trim(doc_cur, $spaces))
           WHEN 'COL' THEN 'CRC' WHEN '' THEN NULL ELSE upper(trim(doc_cur, $spaces))
       END AS currency
FROM net_sales
