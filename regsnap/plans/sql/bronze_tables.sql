, b AS (
  SELECT 'empresas' AS dataset, source_file, line_no, token, line FROM company_fields
  UNION ALL SELECT 'socios', source_file, line_no, token, line FROM partner_fields)
SELECT dataset, source_file, line_no,
       CASE WHEN regexp_full_match(token, '[0-9]{4}-(0[1-9]|1[0-2])') THEN CAST(token || '-01' AS DATE) END AS snapshot_month,
       list_transform(regexp_extract_all(line, '(?:^|;)("(?:[^"]|"")*"|[^;"]*)', 1),
                      lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                                THEN replace(x[2:-2], '""', '"') ELSE x END) AS fields
FROM b
