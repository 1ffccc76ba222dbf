, f AS (SELECT source_file, min(landed_at) AS landed_at, count(*) AS rows,
               split_part(string_split(regexp_replace(source_file, '^.*/', ''), '_')[-1], '.', 1) AS token
        FROM all_lines GROUP BY source_file),
m AS (SELECT *, CASE WHEN regexp_full_match(token, '[0-9]{4}-(0[1-9]|1[0-2])') THEN CAST(token || '-01' AS DATE) END AS snapshot_month FROM f)
SELECT source_file, snapshot_month, landed_at,
       CAST(date_diff('day', snapshot_month, CAST(timezone('UTC', landed_at) AS DATE)) AS INT) AS lag_days, rows
FROM m WHERE snapshot_month IS NOT NULL
  AND date_diff('day', snapshot_month, CAST(timezone('UTC', landed_at) AS DATE)) > 45
