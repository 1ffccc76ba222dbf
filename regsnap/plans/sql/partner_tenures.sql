, d AS (SELECT DISTINCT cnpj, documento_socio, nome_socio, codigo_qualificacao_socio, data_origem_arquivo AS m
        FROM silver_partners WHERE cnpj IS NOT NULL AND data_origem_arquivo IS NOT NULL),
months AS (SELECT m, row_number() OVER (ORDER BY m) AS n, lead(m) OVER (ORDER BY m) AS next FROM (SELECT DISTINCT m FROM d)),
r AS (SELECT d.*, n, next, n - row_number() OVER (PARTITION BY cnpj, documento_socio, nome_socio, codigo_qualificacao_socio ORDER BY m) AS run
      FROM d JOIN months USING (m))
SELECT cnpj, documento_socio, nome_socio, codigo_qualificacao_socio, min(m) AS valid_from, max(m) AS last_seen,
       CASE WHEN max(n) < (SELECT max(n) FROM months) THEN max(next) END AS valid_to, max(n) - min(n) + 1 AS months
FROM r GROUP BY cnpj, documento_socio, nome_socio, codigo_qualificacao_socio, run
