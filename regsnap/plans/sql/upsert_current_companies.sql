, d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT data_carga_dados, data_origem_arquivo, cnpj, razao_social, natureza_juridica,
           qualificao_responsavel, capital_social, cod_porte,
           row_number() OVER (PARTITION BY cnpj, data_origem_arquivo
                              ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
    FROM silver_companies WHERE cnpj IS NOT NULL AND data_origem_arquivo IS NOT NULL) WHERE rn = 1)
, g AS (
  SELECT cnpj, arg_max_null(razao_social, data_origem_arquivo) AS razao_social,
         arg_max_null(natureza_juridica, data_origem_arquivo) AS natureza_juridica,
         arg_max_null(qualificao_responsavel, data_origem_arquivo) AS qualificao_responsavel,
         arg_max_null(capital_social, data_origem_arquivo) AS capital_social,
         arg_max_null(cod_porte, data_origem_arquivo) AS cod_porte,
         min(data_origem_arquivo) AS first_seen, max(data_origem_arquivo) AS last_seen
  FROM d GROUP BY cnpj)
SELECT cnpj, razao_social, natureza_juridica, qualificao_responsavel, capital_social, cod_porte,
       first_seen, last_seen, last_seen = (SELECT max(data_origem_arquivo) FROM d) AS active
FROM g
