SELECT * EXCLUDE (row_id)
FROM typed_bank_complaints
QUALIFY row_number() OVER (
    PARTITION BY ano, trimestre, instituicao_financeira ORDER BY data_carga DESC, row_id
) = 1
