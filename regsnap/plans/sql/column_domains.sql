, c AS (
  SELECT 'empresas' AS dataset, column_name, value FROM (
    SELECT CAST(data_origem_arquivo AS VARCHAR) AS data_origem_arquivo, CAST(cnpj AS VARCHAR) AS cnpj,
           razao_social, CAST(natureza_juridica AS VARCHAR) AS natureza_juridica,
           CAST(qualificao_responsavel AS VARCHAR) AS qualificao_responsavel,
           CAST(capital_social AS VARCHAR) AS capital_social, CAST(cod_porte AS VARCHAR) AS cod_porte
    FROM silver_companies)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (data_origem_arquivo, cnpj, razao_social, natureza_juridica,
                                                   qualificao_responsavel, capital_social, cod_porte))),
p AS (
  SELECT 'socios' AS dataset, column_name, value FROM (
    SELECT CAST(tipo_socio AS VARCHAR) AS tipo_socio, CAST(codigo_qualificacao_socio AS VARCHAR) AS codigo_qualificacao_socio
    FROM silver_partners)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (tipo_socio, codigo_qualificacao_socio)))
SELECT dataset, column_name, value, count(*) AS rows FROM (SELECT * FROM c UNION ALL SELECT * FROM p)
GROUP BY 1, 2, 3
