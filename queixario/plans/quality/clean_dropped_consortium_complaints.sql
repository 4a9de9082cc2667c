WITH consortium_complaints AS (SELECT * FROM dropped_consortium_complaints)
SELECT * FROM silver_consortium_complaints
