-- uses: net_sales
SELECT * FROM net_sales
