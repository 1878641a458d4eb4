-- uses: judged_net_sales
SELECT doc_entry, line_num, item_code, card_code, slp_code, doc_cur, unlinked_credit, doc_date,
       doc_num, quantity, amount,
       concat_ws(',', if(null_date, 'null_date', NULL),
                 if(unknown_customer, 'unknown_customer', NULL),
                 if(quantity_range, 'quantity_range', NULL),
                 if(amount_range, 'amount_range', NULL)) AS reasons
FROM judged_net_sales
WHERE reasons <> ''
