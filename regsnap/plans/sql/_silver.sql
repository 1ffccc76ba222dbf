-- Raw lines split into fields (';' outside quotes), unquoted, with the file-name month.
WITH company_fields AS (
  SELECT source_file, line_no, landed_at, line,
         list_transform(regexp_extract_all(line, '(?:^|;)("(?:[^"]|"")*"|[^;"]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                                  THEN replace(x[2:-2], '""', '"') ELSE x END) AS f,
         split_part(string_split(regexp_replace(source_file, '^.*/', ''), '_')[-1], '.', 1) AS token
  FROM company_lines),
partner_fields AS (
  SELECT source_file, line_no, landed_at, line,
         list_transform(regexp_extract_all(line, '(?:^|;)("(?:[^"]|"")*"|[^;"]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                                  THEN replace(x[2:-2], '""', '"') ELSE x END) AS f,
         split_part(string_split(regexp_replace(source_file, '^.*/', ''), '_')[-1], '.', 1) AS token
  FROM partner_lines),
silver_companies AS (
  SELECT DATE '2025-01-31' AS data_carga_dados,
         CASE WHEN regexp_full_match(token, '[0-9]{4}-(0[1-9]|1[0-2])') THEN CAST(token || '-01' AS DATE) END AS data_origem_arquivo,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS cnpj,
         NULLIF(regexp_replace(f[2], '^[ \t]+', ''), '') AS razao_social,
         CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS natureza_juridica,
         CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS qualificao_responsavel,
         CASE WHEN regexp_full_match(f[5], '([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]{1,2})?')
              THEN TRY_CAST(replace(replace(f[5], '.', ''), ',', '.') AS DECIMAL(15,2)) END AS capital_social,
         CASE WHEN regexp_full_match(f[6], '[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS cod_porte,
         source_file, line_no, landed_at
  FROM company_fields),
silver_partners AS (
  SELECT DATE '2025-01-31' AS data_carga_dados,
         CASE WHEN regexp_full_match(token, '[0-9]{4}-(0[1-9]|1[0-2])') THEN CAST(token || '-01' AS DATE) END AS data_origem_arquivo,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS cnpj,
         CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS tipo_socio,
         NULLIF(regexp_replace(f[3], '^[ \t]+', ''), '') AS nome_socio,
         NULLIF(f[4], '') AS documento_socio,
         CASE WHEN regexp_full_match(f[5], '[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS codigo_qualificacao_socio
  FROM partner_fields),
establishment_fields AS (
  SELECT source_file, line_no, landed_at, line,
         list_transform(regexp_extract_all(line, '(?:^|;)("(?:[^"]|"")*"|[^;"]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                                  THEN replace(x[2:-2], '""', '"') ELSE x END) AS f,
         split_part(string_split(regexp_replace(source_file, '^.*/', ''), '_')[-1], '.', 1) AS token
  FROM establishment_lines),
code_fields AS (
  SELECT source_file, line_no, landed_at, line,
         list_transform(regexp_extract_all(line, '(?:^|;)("(?:[^"]|"")*"|[^;"]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                                  THEN replace(x[2:-2], '""', '"') ELSE x END) AS f,
         split_part(string_split(regexp_replace(source_file, '^.*/', ''), '_')[-1], '.', 1) AS token
  FROM code_lines),
silver_establishments AS (
  SELECT CASE WHEN regexp_full_match(token, '[0-9]{4}-(0[1-9]|1[0-2])') THEN CAST(token || '-01' AS DATE) END AS data_origem_arquivo,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS cnpj,
         NULLIF(f[2], '') AS cnpj_ordem,
         NULLIF(f[3], '') AS cnpj_dv,
         CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS matriz_filial,
         NULLIF(regexp_replace(f[5], '^[ \t]+', ''), '') AS nome_fantasia
  FROM establishment_fields),
code_rows AS (
  SELECT CASE WHEN regexp_replace(source_file, '^.*/', '') LIKE '%CNAECSV%' THEN 'cnae'
              WHEN regexp_replace(source_file, '^.*/', '') LIKE '%NATJUCSV%' THEN 'natureza'
              WHEN regexp_replace(source_file, '^.*/', '') LIKE '%QUALSCSV%' THEN 'qualificacao' END AS kind,
         CASE WHEN regexp_full_match(token, '[0-9]{4}-(0[1-9]|1[0-2])') THEN CAST(token || '-01' AS DATE) END AS month,
         line_no, f[1] AS raw_code,
         NULLIF(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '') AS label
  FROM code_fields),
lookup_codes AS (
  SELECT kind, CAST(raw_code AS INTEGER) AS code,
         arg_max(label, CASE WHEN label IS NOT NULL THEN line_no END) AS label
  FROM code_rows r
  WHERE kind IS NOT NULL AND month IS NOT NULL AND regexp_full_match(raw_code, '[0-9]+')
    AND month = (SELECT max(month) FROM code_rows r2 WHERE r2.kind = r.kind AND r2.month IS NOT NULL)
  GROUP BY kind, CAST(raw_code AS INTEGER)),
all_lines AS (
  SELECT * FROM company_lines UNION ALL SELECT * FROM partner_lines
  UNION ALL SELECT * FROM establishment_lines UNION ALL SELECT * FROM code_lines)
