-- Every file, month block and entry of the monthly sales files, and whether the file is readable.
WITH files AS (
    SELECT DISTINCT file_id,
           if(json_type(try_cast(content AS JSON)) = 'ARRAY', content::JSON->'$[*]', NULL) AS blocks
    FROM monthly_sales_files
), blocks AS (
    SELECT file_id, blocks IS NULL AS malformed,
           unnest(if(len(blocks) > 0, range(1, len(blocks) + 1), [0])) AS block_no,
           unnest(blocks) AS block
    FROM files
), entries AS (
    SELECT *, unnest(if(len(sales) > 0, range(1, len(sales) + 1), [0])) AS entry_no,
           unnest(sales) AS entry
    FROM (SELECT * EXCLUDE (block), block->'$.ventas[*]' AS sales,
                 json_type(block->'ventas') = 'ARRAY' AS has_sales,
                 try(make_date((block->>'anio')::INT, (block->>'mes')::INT, 1)) AS month
          FROM blocks)
)
SELECT * EXCLUDE (malformed, has_sales),
       bool_and(coalesce(
           NOT malformed
           AND (block_no = 0 OR has_sales AND year(month) BETWEEN 1 AND 9999)
           AND (entry_no = 0 OR product <> '' AND isfinite(quantity) AND isfinite(unit_price)),
           false)) OVER (PARTITION BY file_id) AS readable
FROM (SELECT * EXCLUDE (sales, entry), entry->>'item' AS item,
             upper(trim(entry->>'item', $spaces)) AS product,
             try_cast(entry->>'cantidad' AS DOUBLE) AS quantity,
             try_cast(entry->>'precio' AS DOUBLE) AS unit_price,
             try_cast(entry->>'cantidad' AS DECIMAL(38, 6)) AS units,
             try((entry->>'cantidad')::DECIMAL(38, 6) * (entry->>'precio')::DECIMAL(38, 10)) AS usd
      FROM entries)
