-- uses: credit_rows
SELECT *, sum(credited) OVER (PARTITION BY sales_month, currency
                              ORDER BY credit_month) AS credited_to_date
FROM (SELECT date_trunc('month', i.doc_date)::DATE AS sales_month,
             date_trunc('month', c.doc_date)::DATE AS credit_month,
             coalesce(currency, 'NONE') AS currency,
             date_diff('month', i.doc_date, c.doc_date)::INT AS months_later,
             count(*) AS credit_lines, coalesce(sum(line_total), 0) AS credited
      FROM credit_rows c JOIN erp_invoices i ON i.doc_entry = base_entry
      WHERE c.doc_date IS NOT NULL AND i.doc_date IS NOT NULL
      GROUP BY 1, 2, 3, 4)
