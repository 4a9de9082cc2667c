SELECT
    * EXCLUDE (arquivo_origem, data_carga),
    row_number() OVER (
        PARTITION BY ano, semestre, administradora
        ORDER BY qtd_procedentes DESC NULLS LAST, irregularidade NULLS LAST
    )::INT AS ranking_dentro_administradora,
    row_number() OVER (
        PARTITION BY ano, semestre, irregularidade
        ORDER BY qtd_procedentes DESC NULLS LAST, administradora NULLS LAST
    )::INT AS ranking_dentro_irregularidade,
    data_carga
FROM silver_consortium_irregularities
