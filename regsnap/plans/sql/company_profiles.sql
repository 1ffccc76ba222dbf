, d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY data_origem_arquivo DESC, landed_at DESC, source_file DESC, line_no DESC) AS rn,
                              min(data_origem_arquivo) OVER (PARTITION BY cnpj) AS first_month
                       FROM silver_companies WHERE cnpj IS NOT NULL AND data_origem_arquivo IS NOT NULL) WHERE rn = 1),
e AS (SELECT cnpj, data_origem_arquivo AS m, min(nome_fantasia) FILTER (matriz_filial = 1) AS nome_fantasia,
             count(DISTINCT cnpj_ordem) FILTER (matriz_filial = 2) AS branches
      FROM silver_establishments WHERE cnpj IS NOT NULL AND data_origem_arquivo IS NOT NULL GROUP BY 1, 2),
p AS (SELECT cnpj, data_origem_arquivo AS m, count(DISTINCT (documento_socio, nome_socio)) FILTER (nome_socio IS NOT NULL) AS partners,
             coalesce(bool_or(documento_socio = '***999999**'), false) AS any_foreign
      FROM silver_partners WHERE cnpj IS NOT NULL AND data_origem_arquivo IS NOT NULL GROUP BY 1, 2),
o AS (SELECT CAST(documento_socio[1:8] AS BIGINT) AS owner, data_origem_arquivo AS m, count(DISTINCT cnpj) AS companies_owned
      FROM silver_partners WHERE tipo_socio = 1 AND regexp_full_match(documento_socio, '[0-9]{14}')
        AND TRY_CAST(documento_socio[1:8] AS BIGINT) <> cnpj GROUP BY 1, 2)
SELECT d.cnpj, d.data_origem_arquivo, first_month, d.data_origem_arquivo = (SELECT max(data_origem_arquivo) FROM d) AS active, razao_social,
       n.label AS natureza,
       coalesce(CASE WHEN qualificao_responsavel IN (5, 10, 16, 17, 19, 24, 31, 32, 34, 39, 40, 41, 42, 43, 46, 49, 50, 51, 54, 59, 60, 61, 62, 65)
                     THEN q.label END, 'Qualificação Indefinida') AS desc_qualificacao_responsavel,
       capital_social, cod_porte, nome_fantasia,
       CASE WHEN d.data_origem_arquivo IN (SELECT m FROM e) THEN coalesce(branches, 0) END AS branches,
       CASE WHEN d.data_origem_arquivo IN (SELECT m FROM p) THEN coalesce(partners, 0) END AS partners,
       CASE WHEN d.data_origem_arquivo IN (SELECT m FROM p) THEN coalesce(any_foreign, false) END AS any_foreign,
       CASE WHEN d.data_origem_arquivo IN (SELECT m FROM p) THEN coalesce(companies_owned, 0) END AS companies_owned
FROM d LEFT JOIN lookup_codes n ON n.kind = 'natureza' AND n.code = natureza_juridica
LEFT JOIN lookup_codes q ON q.kind = 'qualificacao' AND q.code = qualificao_responsavel
LEFT JOIN e ON e.cnpj = d.cnpj AND e.m = d.data_origem_arquivo LEFT JOIN p ON p.cnpj = d.cnpj AND p.m = d.data_origem_arquivo
LEFT JOIN o ON o.owner = d.cnpj AND o.m = d.data_origem_arquivo
