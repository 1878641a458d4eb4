-- uses: invoice_rows
SELECT doc_entry, first(doc_entry) OVER (alike ORDER BY posted_at, doc_entry) AS original_entry,
       len(content) AS lines, count(*) OVER alike AS copies
FROM (SELECT doc_entry, doc_date, customer, currency, posted_at,
             list_sort(list((product, quantity, line_total))) AS content
      FROM invoice_rows WHERE doc_date IS NOT NULL AND customer IS NOT NULL GROUP BY ALL)
WINDOW alike AS (PARTITION BY doc_date, customer, currency, content)
QUALIFY doc_entry <> original_entry
