-- uses: coded_net_sales
SELECT product, on_hand, coalesce(sold, 0) AS sold_90d,
       CASE WHEN sold_90d > 0 THEN if(on_hand > 0, 'covered', 'stock_out')
            ELSE if(on_hand > 0, 'dead_stock', 'idle') END AS status,
       if(status = 'covered', 90 * on_hand::DOUBLE / sold_90d::DOUBLE, NULL) AS cover_days
FROM (SELECT upper(trim(item_code, $spaces)) AS product,
             max_by(coalesce(on_hand, 0), row_id) AS on_hand
      FROM erp_products WHERE product <> '' GROUP BY 1)
LEFT JOIN (SELECT product, sum(quantity) AS sold FROM coded_net_sales
           WHERE (SELECT max(doc_date) FROM erp_invoices) - doc_date BETWEEN 0 AND 89
           GROUP BY 1) USING (product)
