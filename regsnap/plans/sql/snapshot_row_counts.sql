, l AS (
  SELECT source_file, line_no, line,
         CASE WHEN regexp_replace(source_file, '^.*/', '') LIKE '%EMPRECSV%' THEN 'EMPRECSV'
              WHEN regexp_replace(source_file, '^.*/', '') LIKE '%SOCIOCSV%' THEN 'SOCIOCSV'
              WHEN regexp_replace(source_file, '^.*/', '') LIKE '%ESTABELE%' THEN 'ESTABELE' END AS dataset,
         split_part(string_split(regexp_replace(source_file, '^.*/', ''), '_')[-1], '.', 1) AS token,
         list_transform(regexp_extract_all(line, '(?:^|;)("(?:[^"]|"")*"|[^;"]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                                  THEN replace(x[2:-2], '""', '"') ELSE x END)[1] AS k
  FROM (SELECT * FROM company_lines UNION ALL SELECT * FROM partner_lines UNION ALL SELECT * FROM establishment_lines))
SELECT dataset,
       CASE WHEN regexp_full_match(token, '[0-9]{4}-(0[1-9]|1[0-2])') THEN CAST(token || '-01' AS DATE) END AS snapshot_month,
       count(DISTINCT source_file) AS files, count(*) AS rows, count(DISTINCT (source_file, line_no)) AS distinct_rows,
       count(DISTINCT CASE WHEN regexp_full_match(k, '[0-9]+') THEN TRY_CAST(k AS BIGINT) END) AS companies
FROM l GROUP BY 1, 2
