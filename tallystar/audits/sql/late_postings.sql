-- uses: document_headers
SELECT doc_type, date_trunc('month', doc_date)::DATE AS month, count(*) AS documents,
       count(*) FILTER (date_trunc('month', posted_at) > doc_date) AS after_month_end,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_delay, max(delay) AS max_delay
FROM (SELECT *, (posted_at::DATE - doc_date)::INT AS delay FROM document_headers)
WHERE doc_date IS NOT NULL
GROUP BY 1, 2
