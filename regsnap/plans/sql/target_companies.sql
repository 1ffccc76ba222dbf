, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY data_origem_arquivo DESC,
                               data_carga_dados DESC, cod_porte DESC NULLS LAST) AS rn
  FROM silver_companies
  WHERE cnpj IS NOT NULL AND data_origem_arquivo BETWEEN DATE '2025-01-31' - 90 AND DATE '2025-01-31'),
counted AS (
  SELECT cnpj, data_origem_arquivo, CAST(count(nome_socio) AS INT) AS n,
         bool_or(coalesce(documento_socio = '***999999**', false)) AS any_foreign
  FROM (SELECT DISTINCT cnpj, data_origem_arquivo, documento_socio, nome_socio
        FROM silver_partners WHERE cnpj IS NOT NULL) d
  GROUP BY cnpj, data_origem_arquivo)
SELECT c.data_carga_dados, c.data_origem_arquivo, c.cnpj, g.n AS qtde_socios,
       g.any_foreign AS flag_socio_estrangeiro,
       coalesce(c.cod_porte = 3 AND g.n >= 2, false) AS doc_alvo
FROM ranked c JOIN counted g ON c.cnpj = g.cnpj AND c.data_origem_arquivo = g.data_origem_arquivo
WHERE c.rn = 1
