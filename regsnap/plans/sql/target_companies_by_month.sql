, evaluations AS (SELECT CAST(d AS DATE) AS as_of FROM (VALUES ('2024-08-31'), ('2024-09-30'), ('2024-10-31'), ('2024-11-30'), ('2024-12-31'), ('2025-01-31')) t(d))
, ranked AS (
  SELECT e.as_of, c.*, row_number() OVER (PARTITION BY e.as_of, c.cnpj ORDER BY c.data_origem_arquivo DESC,
                               c.data_carga_dados DESC, c.cod_porte DESC NULLS LAST) AS rn
  FROM silver_companies c JOIN evaluations e
    ON c.data_origem_arquivo BETWEEN e.as_of - 90 AND e.as_of
  WHERE c.cnpj IS NOT NULL),
counted AS (
  SELECT cnpj, data_origem_arquivo, CAST(count(nome_socio) AS INT) AS n,
         bool_or(coalesce(documento_socio = '***999999**', false)) AS any_foreign
  FROM (SELECT DISTINCT cnpj, data_origem_arquivo, documento_socio, nome_socio
        FROM silver_partners WHERE cnpj IS NOT NULL) d
  GROUP BY cnpj, data_origem_arquivo),
gold_at AS (
  SELECT c.as_of, c.cnpj, g.any_foreign AS flag_socio_estrangeiro,
         coalesce(c.cod_porte = 3 AND g.n >= 2, false) AS doc_alvo
  FROM ranked c JOIN counted g ON c.cnpj = g.cnpj AND c.data_origem_arquivo = g.data_origem_arquivo
  WHERE c.rn = 1)
SELECT strftime(e.as_of, '%Y-%m') AS month, count(g.cnpj) AS companies,
       count(*) FILTER (WHERE g.doc_alvo) AS targets, count(*) FILTER (WHERE g.flag_socio_estrangeiro) AS with_foreign
FROM evaluations e LEFT JOIN gold_at g ON g.as_of = e.as_of GROUP BY e.as_of
