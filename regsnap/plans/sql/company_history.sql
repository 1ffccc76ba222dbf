, d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT data_carga_dados, data_origem_arquivo, cnpj, razao_social, natureza_juridica,
           qualificao_responsavel, capital_social, cod_porte,
           row_number() OVER (PARTITION BY cnpj, data_origem_arquivo
                              ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
    FROM silver_companies WHERE cnpj IS NOT NULL AND data_origem_arquivo IS NOT NULL) WHERE rn = 1)
, marked AS (
  SELECT *, lag(row(razao_social, natureza_juridica, qualificao_responsavel, capital_social, cod_porte))
              OVER (PARTITION BY cnpj ORDER BY data_origem_arquivo) AS prev,
            row(razao_social, natureza_juridica, qualificao_responsavel, capital_social, cod_porte) AS cur
  FROM d),
v AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev IS DISTINCT FROM cur THEN 1 ELSE 0 END)
                  OVER (PARTITION BY cnpj ORDER BY data_origem_arquivo) AS ver FROM marked),
g AS (SELECT cnpj, ver, min(data_origem_arquivo) AS valid_from, max(data_origem_arquivo) AS last_seen,
             arg_min(razao_social, data_origem_arquivo) AS razao_social,
             arg_min(natureza_juridica, data_origem_arquivo) AS natureza_juridica,
             arg_min(qualificao_responsavel, data_origem_arquivo) AS qualificao_responsavel,
             arg_min(capital_social, data_origem_arquivo) AS capital_social,
             arg_min(cod_porte, data_origem_arquivo) AS cod_porte
      FROM v GROUP BY cnpj, ver)
SELECT cnpj, valid_from, lead(valid_from) OVER (PARTITION BY cnpj ORDER BY valid_from) AS valid_to, last_seen,
       razao_social, natureza_juridica, qualificao_responsavel, capital_social, cod_porte
FROM g
