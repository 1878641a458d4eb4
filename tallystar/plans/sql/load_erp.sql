-- uses: fact_erp_sales
SELECT * FROM fact_erp_sales
