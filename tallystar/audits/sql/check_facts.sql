-- uses: judged_net_sales
SELECT rule, rule NOT IN ('unknown_product', 'unknown_currency') AS blocking,
       count(doc_entry) AS violations,
       nullif(array_to_string(list_sort(list_distinct(list(doc_entry)))[:5], ','), '') AS examples
FROM (SELECT unnest(['null_date', 'unknown_customer', 'quantity_range', 'amount_range',
                     'unknown_product', 'unknown_currency']) AS rule)
LEFT JOIN (SELECT rule, doc_entry
           FROM judged_net_sales
           UNPIVOT (broken FOR rule IN (null_date, unknown_customer, quantity_range, amount_range,
                                        unknown_product, unknown_currency))
           WHERE broken) USING (rule)
GROUP BY rule
