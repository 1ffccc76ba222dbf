, l AS (SELECT * FROM company_lines UNION ALL SELECT * FROM partner_lines UNION ALL SELECT * FROM establishment_lines),
g AS (SELECT source_file, count(*) AS rows, count(DISTINCT line_no) AS distinct_line_nos,
             count(DISTINCT line) AS distinct_lines FROM l GROUP BY source_file)
SELECT source_file, rows, distinct_line_nos, distinct_lines,
       rows - distinct_line_nos AS relanded, distinct_line_nos - distinct_lines AS repeated_records
FROM g
