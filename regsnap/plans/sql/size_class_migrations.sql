, d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT data_carga_dados, data_origem_arquivo, cnpj, razao_social, natureza_juridica,
           qualificao_responsavel, capital_social, cod_porte,
           row_number() OVER (PARTITION BY cnpj, data_origem_arquivo
                              ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
    FROM silver_companies WHERE cnpj IS NOT NULL AND data_origem_arquivo IS NOT NULL) WHERE rn = 1)
SELECT c.data_origem_arquivo, p.cod_porte AS from_porte, c.cod_porte AS to_porte, count(*) AS companies
FROM d c JOIN d p ON c.cnpj = p.cnpj AND p.data_origem_arquivo = c.data_origem_arquivo - INTERVAL 1 MONTH
GROUP BY 1, 2, 3
