, d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT data_carga_dados, data_origem_arquivo, cnpj, razao_social, natureza_juridica,
           qualificao_responsavel, capital_social, cod_porte,
           row_number() OVER (PARTITION BY cnpj, data_origem_arquivo
                              ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
    FROM silver_companies WHERE cnpj IS NOT NULL AND data_origem_arquivo IS NOT NULL) WHERE rn = 1)
, months AS (SELECT DISTINCT data_origem_arquivo AS m FROM d),
valid AS (SELECT m FROM months WHERE m - INTERVAL 1 MONTH IN (SELECT m FROM months))
SELECT v.m::DATE AS data_origem_arquivo,
  (SELECT count(*) FROM d c WHERE c.data_origem_arquivo = v.m AND NOT EXISTS
     (SELECT 1 FROM d p WHERE p.cnpj = c.cnpj AND p.data_origem_arquivo = v.m - INTERVAL 1 MONTH)) AS appeared,
  (SELECT count(*) FROM d p WHERE p.data_origem_arquivo = v.m - INTERVAL 1 MONTH AND NOT EXISTS
     (SELECT 1 FROM d c WHERE c.cnpj = p.cnpj AND c.data_origem_arquivo = v.m)) AS vanished,
  (SELECT count(*) FROM d c JOIN d p ON c.cnpj = p.cnpj AND p.data_origem_arquivo = c.data_origem_arquivo - INTERVAL 1 MONTH
     WHERE c.data_origem_arquivo = v.m AND c.razao_social IS DISTINCT FROM p.razao_social) AS name_changed,
  (SELECT count(*) FROM d c JOIN d p ON c.cnpj = p.cnpj AND p.data_origem_arquivo = c.data_origem_arquivo - INTERVAL 1 MONTH
     WHERE c.data_origem_arquivo = v.m AND c.capital_social IS DISTINCT FROM p.capital_social) AS capital_changed,
  (SELECT count(*) FROM d c JOIN d p ON c.cnpj = p.cnpj AND p.data_origem_arquivo = c.data_origem_arquivo - INTERVAL 1 MONTH
     WHERE c.data_origem_arquivo = v.m AND c.cod_porte IS DISTINCT FROM p.cod_porte) AS size_changed
FROM valid v
