"""Data dictionary: descriptions of each layer, table and column, published as catalog comments."""

LAYER_COMMENTS = {
    "bronze": "Raw rows as published, aligned by column name and stamped with their origin.",
    "silver": "Clean, typed rows with one row per business key.",
    "gold": "Rankings, summaries, risk classes and the star schema, ready for analysis.",
}

TABLE_COMMENTS = {
    "bronze_bank_complaints": "Every record of the quarterly bank responses.",
    "bronze_ombudsman": "Every object of the ombudsman responses.",
    "bronze_consortium_complaints": "Every record of the half-yearly consortium responses.",
    "bronze_bank_irregularities": "The latest dropped record per institution, irregularity and quarter.",
    "bronze_consortium_irregularities": "The latest dropped record per administrator, irregularity and semester.",
    "bronze_irregularity_catalog": "The latest dropped catalogue record per irregularity, type and quarter.",
    "bronze_conglomerate_complaints": "The latest dropped record per group member and quarter.",
    "bronze_documentation": "Every PDF of the drop with what the document service extracted from it.",
    "site_audit_log": "Every CSV file of the drop with its type and outcome.",
    "silver_bank_complaints": "An institution's complaints and clients in a quarter.",
    "silver_ombudsman": "The service quality of an institution's ombudsman in a period.",
    "silver_consortium_complaints": "An administrator's complaints and members in a semester.",
    "silver_bank_irregularities": "An institution's complaints about one irregularity in a quarter.",
    "silver_consortium_irregularities": "An administrator's complaints about one irregularity in a semester.",
    "silver_irregularity_catalog": "An irregularity listed for a quarter or semester.",
    "silver_conglomerate_complaints": "A group member's complaints in a quarter.",
    "silver_watched_volumes": "The current volume of each institution quarter, kept for the watchlist.",
    "silver_watched_irregularities": "The current counts of each irregularity row, kept for the top list.",
    "silver_irregularity_subtotals": "Each irregularity's totals in one bucket of a quarter, kept for the top list.",
    "gold_complaint_ranking": "All institutions of each quarter, ranked by complaints.",
    "gold_complaint_annual_summary": "Bank complaints by year and size class.",
    "gold_ombudsman_ranking": "All ombudsman offices of each period, ranked by grade and by upheld complaints.",
    "gold_ombudsman_annual_summary": "Ombudsman grades and answers by year and size class.",
    "gold_consortium_ranking": "All administrators of each semester, ranked by complaints and by index.",
    "gold_consortium_annual_summary": "Consortium complaints by year.",
    "gold_complaint_risk": "Each institution quarter with its ombudsman grade and risk class.",
    "gold_sector_comparison": "Banks and consortia side by side, by year.",
    "gold_bank_irregularity_ranking": "Irregularities ranked within institutions, and vice versa.",
    "gold_bank_irregularity_annual_summary": "Bank irregularities by year and size class.",
    "gold_top_irregularities": "The ten irregularities with the most upheld complaints in each quarter.",
    "gold_consortium_irregularity_ranking": "Irregularities ranked within administrators, and vice versa.",
    "gold_irregularity_evolution": "Each institution's upheld complaints, quarter by quarter.",
    "gold_consortium_irregularity_annual_summary": "Consortium irregularities by year.",
    "gold_dim_time": "Star schema: quarters.",
    "gold_dim_institution": "Star schema: banks and consortium administrators.",
    "gold_dim_risk": "Star schema: risk classes.",
    "gold_dim_irregularity": "Star schema: irregularity wordings.",
    "gold_fact_service": "Star schema: complaints, clients and grade of a firm in a period.",
    "gold_fact_irregularities": "Star schema: upheld complaints per bank, irregularity and quarter.",
    "gold_latest_complaint_ranking": "Dashboard: the ten institutions with the most complaints in the chosen quarter.",
    "gold_top_complaint_institutions": "Dashboard: the fifteen institutions with the most complaints ever.",
    "gold_latest_ombudsman_ranking": "Dashboard: the chosen quarter's ombudsman ranking, with long-run grades.",
    "gold_top_ombudsman_institutions": "Dashboard: the fifteen firms with the best mean ombudsman grade.",
    "gold_latest_irregularity_ranking": "Dashboard: all irregularities of the chosen quarter, by upheld complaints.",
    "gold_top_irregularity_institutions": "Dashboard: the chosen quarter's fifteen institutions with most upheld.",
    "gold_irregularity_macro_categories": "Dashboard: upheld complaints by quarter and theme.",
    "gold_risk_watchlist": "The institution quarters of critical or high risk.",
    "gold_live_top_irregularities": "Each quarter's ten leading irregularities among the loads streamed so far.",
    "gold_fetch_health": "Responses per day and endpoint, by outcome.",
}

COLUMN_COMMENTS = {
    "ano": "Year that the figures refer to.",
    "trimestre": "Quarter, 1 to 4.",
    "semestre": "Semester, 1 or 2.",
    "periodo": "Quarter or semester, as tipo_periodo says.",
    "tipo_periodo": "T for a quarter, S for a semester.",
    "periodicidade": "How often the sector's figures are published.",
    "fonte": "Sector: banks or consortia.",
    "categoria": "Size class of the firm.",
    "tipo": "Single firm or group; in the catalogue, whether a rule covers the irregularity.",
    "tipo_instituicao": "Kind of institution.",
    "cnpj_if": "Registration number of the institution; null for groups.",
    "cnpj_ac": "Registration number of the administrator.",
    "instituicao_financeira": "Name of the institution or group.",
    "administradora": "Name of the consortium administrator.",
    "conglomerado": "Name of the group that the institution belongs to.",
    "irregularidade": "Wording of the kind of fault.",
    "aplicacao": "When the irregularity applies.",
    "indice": "Published complaint index.",
    "indice_medio": "Plain mean of the complaint index.",
    "qtd_reclamacoes": "Complaints in total or, where that is no longer published, answered ones.",
    "qtd_total_reclamacoes": "Complaints in total.",
    "qtd_total_reclamacoes_respondidas": "Complaints answered.",
    "qtd_total_reclamacoes_analisadas": "Complaints examined.",
    "qtd_reclamacoes_procedentes": "Complaints upheld.",
    "qtd_reclamacoes_procedentes_extrapoladas": "Complaints upheld, estimated from a sample.",
    "qtd_reclamacoes_reguladas_procedentes": "Complaints covered by a rule and upheld.",
    "qtd_reclamacoes_reguladas_proc_extrapoladas": "Complaints covered by a rule and upheld, estimated from a sample.",
    "qtd_reclamacoes_reguladas_outras": "Complaints covered by a rule and not upheld.",
    "qtd_reclamacoes_outras": "Complaints covered by a rule and not upheld.",
    "qtd_reclamacoes_nao_reguladas": "Complaints not covered by a rule.",
    "qtd_total": "Complaints in total.",
    "qtd_total_respondidas": "Complaints answered.",
    "qtd_analisadas": "Complaints examined.",
    "qtd_procedentes": "Complaints upheld.",
    "qtd_procedentes_extrapoladas": "Complaints upheld, estimated from a sample.",
    "qtd_outras": "Complaints covered by a rule and not upheld.",
    "qtd_nao_reguladas": "Complaints not covered by a rule.",
    "qtd_total_clientes_ccs_scr": "Clients in the account (CCS) and credit (SCR) registers together.",
    "qtd_clientes_ccs": "Clients in the account register.",
    "qtd_clientes_scr": "Clients in the credit register.",
    "qtd_clientes_fgc": "Clients covered by the deposit guarantee fund.",
    "qtd_clientes_consorciados": "Members of the administrator's consortia.",
    "qtd_clientes": "Clients of the bank, or members of the administrator's consortia.",
    "qtd_instituicoes": "Distinct institutions.",
    "qtd_administradoras": "Distinct administrators.",
    "qtd_tipos_irregularidade": "Distinct irregularities.",
    "qtd_ocorrencias": "Complaints upheld.",
    "total_reclamacoes": "Sum of all complaints.",
    "total_procedentes": "Sum of upheld complaints.",
    "total_nao_reguladas": "Sum of complaints not covered by a rule.",
    "total_clientes": "Sum of clients; a client counts in every period.",
    "taxa_reclamacoes_por_milhao": "Complaints per million clients.",
    "taxa_por_milhao": "The year's complaints per million of the year's summed clients.",
    "num_respostas_fornecidas": "Answers given by the ombudsman.",
    "num_respostas_atrasadas": "Answers given late.",
    "tempo_medio_respostas": "Mean days until the ombudsman answered.",
    "qtd_reclamacoes_proc_qualid": "Upheld complaints about the quality of an answer.",
    "qtd_reclamacoes_proc_ouvidoria": "Upheld complaints about the ombudsman.",
    "qtd_reclamacoes_encerradas": "Complaints closed.",
    "qtd_reclamacoes_encerradas_ouvidoria": "Complaints closed, from the ombudsman report.",
    "adesao_consumidor_gov": "SIM if the institution joined the mediation service.",
    "qtd_adesao_consumidor_gov": "Reports of institutions that had joined the mediation service.",
    "total_respostas": "Sum of answers given.",
    "total_respostas_atrasadas": "Sum of late answers.",
    "total_reclamacoes_encerradas": "Sum of closed complaints.",
    "nota_prazo": "Ombudsman grade for speed, 0 to 5.",
    "nota_qualidade": "Ombudsman grade for quality, 0 to 5.",
    "nota_final": "Final ombudsman grade, 0 to 5.",
    "nota_prazo_media": "Mean grade for speed.",
    "nota_qualidade_media": "Mean grade for quality.",
    "nota_final_media": "Mean final grade.",
    "nota_prazo_ouvidoria": "The quarter's ombudsman grade for speed.",
    "nota_qualidade_ouvidoria": "The quarter's ombudsman grade for quality.",
    "nota_ouvidoria": "The quarter's final ombudsman grade.",
    "tem_dado_ouvidoria": "1 if the quarter has a final ombudsman grade, else 0.",
    "classificacao_risco": "CRÍTICO, ALTO, MÉDIO or BAIXO; null without a volume or a grade.",
    "ranking_periodo": "Place in the quarter by complaints; 1 has the most.",
    "ranking_reclamacoes": "Place in the quarter by complaints; 1 has the most.",
    "ranking_nota": "Place in the period by final grade; 1 is the best.",
    "ranking_volume_reclamacoes": "Place in the period by upheld complaints about the ombudsman.",
    "ranking_volume": "Place in the semester by complaints; 1 has the most.",
    "ranking_indice": "Place in the semester by index; 1 has the highest.",
    "ranking_dentro_instituicao": "Place among the institution's irregularities by upheld complaints.",
    "ranking_dentro_administradora": "Place among the administrator's irregularities by upheld complaints.",
    "ranking_dentro_irregularidade": "Place among the firms with this irregularity by upheld complaints.",
    "rank_periodo": "Place among the quarter's irregularities by upheld complaints.",
    "id_tempo": "Key of gold_dim_time.",
    "id_instituicao": "Key of gold_dim_institution.",
    "id_risco": "Key of gold_dim_risk.",
    "id_irregularidade": "Key of gold_dim_irregularity.",
    "nome_instituicao": "Name of the bank or administrator.",
    "descricao_irregularidade": "Wording of the kind of fault.",
    "indice_reclamacoes": "Published complaint index.",
    "dia": "Midnight of the day on which the responses were fetched.",
    "endpoint": "Service that was asked.",
    "respostas": "Responses in total.",
    "com_conteudo": "Successful responses with a body.",
    "vazias": "Successful responses without a body.",
    "falhas": "Errors and timeouts.",
    "total_bytes": "Sum of the body lengths.",
    "ano_extracao": "Year that the request asked for.",
    "periodo_extracao": "Period that the request asked for.",
    "arquivo_origem": "Name of the file that the row came from.",
    "data_carga": "When the row was fetched or its file received.",
    "administradora_de_consorcio": "Name of the consortium administrator, as published.",
    "quantidade_de_reclamacoes_reguladas_procedentes": "Complaints covered by a rule and upheld, as published.",
    "quantidade_de_reclamacoes_reguladas_procedentes_extrapoladas": (
        "Complaints covered by a rule and upheld, estimated from a sample, as published."
    ),
    "quantidade_de_reclamacoes_reguladas_outras": "Complaints covered by a rule and not upheld, as published.",
    "quantidade_de_reclamacoes_nao_reguladas": "Complaints not covered by a rule, as published.",
    "quantidade_de_reclamacoes_procedentes": "Complaints upheld, as published since mid-2024.",
    "quantidade_de_reclamacoes_procedentes_extrapoladas": "Complaints upheld, estimated from a sample, as published.",
    "quantidade_total_de_reclamacoes": "Complaints in total, as published.",
    "quantidade_total_de_reclamacoes_respondidas": "Complaints answered, as published.",
    "quantidade_total_de_reclamacoes_analisadas": "Complaints examined, as published.",
    "quantidade_total_de_clientes_ccs_e_scr": "Clients in the account and credit registers together, as published.",
    "quantidade_de_clientes_ccs": "Clients in the account register, as published.",
    "quantidade_de_clientes_scr": "Clients in the credit register, as published.",
    "quantidade_de_clientes_fgc": "Clients covered by the deposit guarantee fund, as published.",
    "quantidade_de_clientes_consorciados": "Members of the administrator's consortia, as published.",
    "trimestre_num": "The first number in the published quarter label.",
    "semestre_num": "The first number in the published semester label.",
    "path": "Where the file lies in the drop.",
    "arquivo": "Name of the file, without its folders.",
    "file_name": "Name of the file, without its folders.",
    "ano_pasta": "Name of the folder that holds the file, normally a year.",
    "tamanho": "Size of the file in bytes.",
    "tipo_detectado": "Kind of file by its header; desconhecido if none fits, erro if unreadable.",
    "linhas": "Data records in the file; 0 if it is unreadable.",
    "status": "processado, nao_classificado or erro.",
    "data_processamento": "When the file was handled.",
    "tipo_documento": "Kind of document, according to the document service.",
    "resumo": "Summary of the document.",
    "metodologia": "What the document says about how figures are computed.",
    "alteracoes": "The changes that the document lists, each with its date.",
    "qtd_alteracoes": "Number of changes that the document lists.",
    "arquivos_descritos": "The download files that the document describes.",
    "qtd_arquivos_descritos": "Number of download files that the document describes.",
    "parse_ok": "Whether the document service reported no error; null without a valid reply.",
    "metadata": "What the document service noted about the file, as JSON.",
    "row_id": "Origin: position of the raw row in order of arrival.",
    "_response_id": "Origin: the response that the row came in.",
    "_path": "Origin: the file that the row came in.",
    "_record": "Origin: number of the record in its response or file.",
    "periodicidade_extracao": "Kind of period that the request asked for.",
    "_year": "Partition: the published year as a number.",
    "_bucket": "Partition: a hash of the key, which keeps updates small.",
}


def get_column_comment(column_name: str) -> str:
    return COLUMN_COMMENTS.get(
        column_name,
        "A column beyond the known layout, kept as some source files published it.",
    )
