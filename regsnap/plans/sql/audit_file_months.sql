, f AS (SELECT source_file, count(*) AS rows FROM all_lines GROUP BY source_file)
SELECT source_file, split_part(string_split(regexp_replace(source_file, '^.*/', ''), '_')[-1], '.', 1) AS token, rows
FROM f
WHERE NOT regexp_full_match(split_part(string_split(regexp_replace(source_file, '^.*/', ''), '_')[-1], '.', 1),
                            '[0-9]{4}-(0[1-9]|1[0-2])')
