, c AS (
  SELECT 'empresas' AS dataset, data_origem_arquivo, count(*) AS rows,
         count(*) FILTER (WHERE cnpj IS NULL) AS cnpj, count(*) FILTER (WHERE razao_social IS NULL) AS razao_social,
         count(*) FILTER (WHERE natureza_juridica IS NULL) AS natureza_juridica,
         count(*) FILTER (WHERE qualificao_responsavel IS NULL) AS qualificao_responsavel,
         count(*) FILTER (WHERE capital_social IS NULL) AS capital_social,
         count(*) FILTER (WHERE cod_porte IS NULL) AS cod_porte
  FROM silver_companies GROUP BY data_origem_arquivo),
p AS (
  SELECT 'socios' AS dataset, data_origem_arquivo, count(*) AS rows,
         count(*) FILTER (WHERE cnpj IS NULL) AS cnpj, count(*) FILTER (WHERE tipo_socio IS NULL) AS tipo_socio,
         count(*) FILTER (WHERE nome_socio IS NULL) AS nome_socio,
         count(*) FILTER (WHERE documento_socio IS NULL) AS documento_socio,
         count(*) FILTER (WHERE codigo_qualificacao_socio IS NULL) AS codigo_qualificacao_socio
  FROM silver_partners GROUP BY data_origem_arquivo)
SELECT dataset, data_origem_arquivo, column_name, rows, nulls FROM (
  UNPIVOT c ON cnpj, razao_social, natureza_juridica, qualificao_responsavel, capital_social, cod_porte
  INTO NAME column_name VALUE nulls)
UNION ALL
SELECT dataset, data_origem_arquivo, column_name, rows, nulls FROM (
  UNPIVOT p ON cnpj, tipo_socio, nome_socio, documento_socio, codigo_qualificacao_socio
  INTO NAME column_name VALUE nulls)
