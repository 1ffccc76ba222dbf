, names AS (
  SELECT 'razao_social' AS field, cnpj, razao_social AS name, data_origem_arquivo AS m FROM silver_companies
  UNION ALL SELECT 'nome_fantasia', cnpj, nome_fantasia, data_origem_arquivo FROM silver_establishments
  UNION ALL SELECT 'nome_socio', cnpj, nome_socio, data_origem_arquivo FROM silver_partners),
texts AS (
  SELECT t AS search_text, upper(regexp_replace(strip_accents(t), '[^A-Za-z0-9]', '', 'g')) AS part
  FROM (SELECT unnest(['COOPERATIVA DOS PRODUTORES', 'participações', 'GmbH']) AS t))
SELECT search_text, field, cnpj, name, max(m) AS last_month
FROM names JOIN texts ON contains(upper(regexp_replace(strip_accents(name), '[^A-Za-z0-9]', '', 'g')), part)
WHERE cnpj IS NOT NULL
GROUP BY ALL
