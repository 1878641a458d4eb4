-- uses: net_sales_crc
WITH RECURSIVE people AS (
    SELECT slp_code, first(u_gestor ORDER BY row_id) AS manager FROM erp_salespeople
    WHERE slp_code IS NOT NULL GROUP BY 1
), teams (head, member) AS (
    SELECT slp_code, slp_code FROM people
    UNION
    SELECT head, slp_code FROM teams JOIN people ON manager = member
)
SELECT head AS slp_code, count(*) AS team_size,
       coalesce(sum(crc) FILTER (member = head), 0) AS own_crc, coalesce(sum(crc), 0) AS team_crc
FROM teams
LEFT JOIN (SELECT slp_code AS member, sum(amount_crc) AS crc FROM net_sales_crc GROUP BY 1)
    USING (member)
GROUP BY head
