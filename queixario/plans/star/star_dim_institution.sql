-- All columns but the surrogate key.
SELECT instituicao_financeira AS nome_instituicao, 'Banco' AS tipo_instituicao FROM silver_bank_complaints
UNION
SELECT instituicao_financeira, 'Banco' FROM silver_bank_irregularities
UNION
SELECT administradora, 'Consórcio' FROM silver_consortium_complaints
