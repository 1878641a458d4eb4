-- The members that a first ERP load can use.
-- uses: master_codes
SELECT * FROM master_codes
