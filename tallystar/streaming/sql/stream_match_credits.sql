-- uses: credit_allocations
SELECT * FROM credit_allocations
