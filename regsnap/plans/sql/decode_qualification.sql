SELECT c.cnpj, c.data_origem_arquivo, c.qualificao_responsavel,
       coalesce(CASE WHEN c.qualificao_responsavel IN (5, 10, 16, 17, 19, 24, 31, 32, 34, 39, 40, 41, 42, 43, 46, 49, 50, 51, 54, 59, 60, 61, 62, 65)
                     THEN l.label END, 'Qualificação Indefinida') AS desc_qualificacao_responsavel
FROM silver_companies c LEFT JOIN lookup_codes l ON l.kind = 'qualificacao' AND l.code = c.qualificao_responsavel
