SELECT
    instituicao_financeira,
    count(nota_final) AS periodos_avaliados,
    round(((sum(nota_final) * 1000000)::HUGEINT // nullif(count(nota_final), 0))::DECIMAL(30, 0) * 0.000001, 2)
        ::DECIMAL(7, 2) AS nota_media_historica
FROM silver_ombudsman
GROUP BY ALL
