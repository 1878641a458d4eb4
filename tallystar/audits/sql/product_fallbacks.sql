-- uses: judged_net_sales
SELECT coalesce(product, '') AS item,
       CASE WHEN product IS NULL THEN 'no_item'
            WHEN product IN (SELECT upper(trim(p.item_code, $spaces)) FROM erp_products p)
                THEN 'dropped_from_dimension'
            ELSE 'not_in_master' END AS cause,
       (SELECT min_by(code, member_id) FROM member_codes WHERE dimension = 'product') AS fallback,
       count(*) AS net_rows, sum(quantity) AS quantity
FROM judged_net_sales
WHERE unknown_product
GROUP BY product
