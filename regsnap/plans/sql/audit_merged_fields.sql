, r AS (
  SELECT source_file, line_no, line,
         CASE WHEN len(list_filter(regexp_extract_all(line, '(?:^|;)("(?:[^"]|"")*"|[^;"]*)', 1),
                                   lambda x: regexp_full_match(x, '".*\\"'))) > 0 THEN 'backslash_before_quote'
              WHEN NULLIF(regexp_replace(f[2], '^[ \t]+', ''), '') LIKE '%";"%' THEN 'separator_in_name' END AS reason
  FROM company_fields)
SELECT source_file, line_no, line, reason FROM r WHERE reason IS NOT NULL
