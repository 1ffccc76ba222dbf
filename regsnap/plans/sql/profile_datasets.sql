, l AS (
  SELECT source_file, regexp_replace(source_file, '^.*/', '') AS b,
         length(regexp_extract_all(line, '(?:^|;)("(?:[^"]|"")*"|[^;"]*)', 1)) AS n
  FROM all_lines)
SELECT CASE WHEN b LIKE '%EMPRECSV%' THEN 'EMPRECSV' WHEN b LIKE '%SOCIOCSV%' THEN 'SOCIOCSV'
            WHEN b LIKE '%ESTABELE%' THEN 'ESTABELE' WHEN b LIKE '%CNAECSV%' THEN 'CNAECSV'
            WHEN b LIKE '%NATJUCSV%' THEN 'NATJUCSV' WHEN b LIKE '%QUALSCSV%' THEN 'QUALSCSV' END AS dataset,
       count(DISTINCT source_file) AS files, count(*) AS rows, CAST(min(n) AS INT) AS min_fields, CAST(max(n) AS INT) AS max_fields
FROM l GROUP BY 1
