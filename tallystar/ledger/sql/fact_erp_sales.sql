-- uses: judged_net_sales
SELECT strftime(doc_date, '%Y%m%d')::INT AS id_date, customer,
       if(unknown_product,
          (SELECT min_by(code, member_id) FROM member_codes WHERE dimension = 'product'),
          product) AS product,
       salesperson, 'UNK' AS warehouse, if(unknown_currency, NULL, currency) AS currency,
       try_cast(quantity AS DECIMAL(21, 6)) AS quantity,
       try_cast(if(currency = 'USD', amount, NULL) AS DECIMAL(21, 6)) AS total_usd,
       try_cast(if(currency = 'CRC', amount, NULL) AS DECIMAL(21, 6)) AS total_crc,
       'DB_SALES' AS source_system, doc_num::VARCHAR AS source_doc_id
FROM judged_net_sales
WHERE NOT refused
