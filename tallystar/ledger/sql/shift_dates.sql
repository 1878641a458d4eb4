-- uses: document_headers
SELECT * EXCLUDE (place), if(place <= 3 AND doc_date IS NOT NULL, place, NULL)::INT AS earliest_rank
FROM (SELECT doc_type, doc_entry, doc_date, (doc_date + INTERVAL 4 YEAR)::DATE AS shifted_date,
             row_number() OVER (PARTITION BY doc_type
                                ORDER BY shifted_date NULLS LAST, doc_entry) AS place
      FROM document_headers)
