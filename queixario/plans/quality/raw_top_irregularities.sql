WITH latest AS (
    SELECT instituicao_financeira, irregularidade, quantidade_de_reclamacoes_procedentes AS qtd
    FROM bank_irregularities
    WHERE ano = '2025' AND try_cast(regexp_extract(trimestre, '[0-9]+') AS INT) = 4
    QUALIFY row_number() OVER (PARTITION BY instituicao_financeira, irregularidade ORDER BY data_carga DESC, row_id) = 1
)
SELECT
    row_number() OVER (
        ORDER BY try_cast(regexp_extract(qtd, '^ *[+-]?[0-9]+ *$') AS INT) DESC NULLS LAST,
            instituicao_financeira NULLS LAST, irregularidade NULLS LAST
    )::INT AS posicao,
    *
FROM latest
QUALIFY posicao <= 10
