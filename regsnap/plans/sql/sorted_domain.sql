, n AS (SELECT DISTINCT natureza_juridica AS v FROM silver_companies),
q AS (SELECT DISTINCT qualificao_responsavel AS v FROM silver_companies),
s AS (SELECT DISTINCT cod_porte AS v FROM silver_companies),
k AS (SELECT DISTINCT capital_social AS v FROM silver_companies),
j AS (SELECT DISTINCT cnpj AS v FROM silver_companies),
ranked AS (
  SELECT 'natureza_juridica' AS column_name, CAST(row_number() OVER (ORDER BY v ASC NULLS FIRST) AS INT) AS rank, CAST(v AS VARCHAR) AS value FROM n
  UNION ALL SELECT 'qualificao_responsavel', CAST(row_number() OVER (ORDER BY v ASC NULLS FIRST) AS INT), CAST(v AS VARCHAR) FROM q
  UNION ALL SELECT 'cod_porte', CAST(row_number() OVER (ORDER BY v ASC NULLS FIRST) AS INT), CAST(v AS VARCHAR) FROM s
  UNION ALL SELECT 'capital_social', CAST(row_number() OVER (ORDER BY v ASC NULLS FIRST) AS INT), CAST(v AS VARCHAR) FROM k
  UNION ALL SELECT 'cnpj', CAST(row_number() OVER (ORDER BY v DESC NULLS LAST) AS INT), CAST(v AS VARCHAR) FROM j)
SELECT column_name, rank, value FROM ranked WHERE rank <= 100
