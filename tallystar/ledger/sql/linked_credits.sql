-- Credit lines with the links that netting follows.
-- uses: credit_rows
SELECT * FROM credit_rows
