, n AS (SELECT DISTINCT f[5] AS nome_fantasia FROM establishment_fields
        WHERE f[5] IS NOT NULL AND f[5] <> '' AND contains(f[5], 'RA')),
r AS (SELECT CAST(row_number() OVER (ORDER BY nome_fantasia COLLATE "C") AS INT) AS rank, nome_fantasia FROM n)
SELECT rank, nome_fantasia FROM r WHERE rank <= 100
