SELECT 'empresas' AS dataset, source_file, line_no,
       CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS cnpj, f[2] AS raw_name
FROM company_fields WHERE regexp_matches(f[2], '^[ \t]')
UNION ALL
SELECT 'socios', source_file, line_no,
       CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END, f[3]
FROM partner_fields WHERE regexp_matches(f[3], '^[ \t]')
