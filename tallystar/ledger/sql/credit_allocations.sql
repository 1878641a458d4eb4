-- Greedy matching: each step serves one credit per pool and carries the pool's stock as a list.
-- uses: invoice_rows credit_rows
WITH RECURSIVE wanted AS (
    SELECT [card_code, item_code, doc_cur] AS pool, doc_entry, line_num, doc_date, slp_code, price,
           abs(quantity) AS need,
           row_number() OVER (PARTITION BY card_code, item_code, doc_cur
                              ORDER BY doc_entry, line_num) AS turn
    FROM credit_rows
    WHERE abs(quantity) > 0.000001 AND abs(line_total) > 0.0001
), steps AS (
    SELECT [card_code, item_code, doc_cur] AS pool, 0::BIGINT AS turn,
           list({entry: doc_entry, line: line_num, day: doc_date, seller: slp_code, price: price,
                 rest: quantity}) AS stock,
           NULL::BIGINT AS base_entry, NULL::INT AS base_line, NULL::DECIMAL(21, 6) AS remaining
    FROM invoice_rows SEMI JOIN credit_rows USING (card_code, item_code, doc_cur)
    GROUP BY 1
    UNION ALL
    SELECT pool, turn,
           [if(s.entry = pick.entry AND s.line = pick.line, struct_update(s, rest := pick.rest), s)
            FOR s IN stock],
           pick.entry, pick.line, pick.rest
    FROM (SELECT *, list_sort([{rank: if(len(earlier) > 0, doc_date - s.day,
                                         coalesce(s.day - DATE '0001-01-01', 1000000000)),
                                entry: s.entry, line: s.line,
                                rest: greatest(s.rest - need, 0)::DECIMAL(21, 6)}
                               FOR s IN if(len(earlier) > 0, earlier, fitting)
                               IF s.rest + 0.000001 >= need])[1] AS pick
          FROM (SELECT *, [s FOR s IN fitting IF s.day <= doc_date] AS earlier
                FROM (SELECT w.*, stock,
                             [s FOR s IN stock
                              IF s.rest > 0.000001 AND (slp_code IS NULL OR s.seller = slp_code)
                                 AND abs(s.price - w.price) <= greatest(1e-4, 1e-4 * w.price)
                             ] AS fitting
                      FROM steps JOIN wanted w ON w.pool = steps.pool AND w.turn = steps.turn + 1)))
)
SELECT doc_entry, line_num, steps.base_entry, steps.base_line, remaining
FROM credit_rows LEFT JOIN wanted USING (doc_entry, line_num) LEFT JOIN steps USING (pool, turn)
