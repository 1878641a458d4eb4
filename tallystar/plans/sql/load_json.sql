-- uses: fact_json_sales
SELECT * EXCLUDE (file_id) FROM fact_json_sales
