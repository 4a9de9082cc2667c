WITH bank_complaints AS (SELECT * FROM dropped_bank_complaints)
SELECT * FROM silver_bank_complaints
