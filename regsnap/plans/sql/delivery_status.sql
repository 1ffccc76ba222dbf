, ok AS (SELECT * FROM archive_fetches WHERE http_status = 200 AND members IS NOT NULL),
f AS (SELECT url, m.name || '_' || split_part(url, '/', -2) || '.csv' AS file_name, m.size AS size, requested_at, attempt_id
      FROM ok, unnest(members) AS u(m)
      WHERE NOT (m.name LIKE '/%' OR m.name LIKE '%\%' OR regexp_matches(m.name, '(^|/)\.\.(/|$)'))),
r AS (SELECT url, file_name, size AS expected_size FROM (
        SELECT *, row_number() OVER (PARTITION BY url, file_name ORDER BY requested_at DESC NULLS LAST, attempt_id DESC NULLS LAST, size DESC NULLS LAST) AS rn FROM f)
      WHERE rn = 1),
g AS (SELECT u.url, r.file_name, r.expected_size FROM (SELECT DISTINCT url FROM archive_fetches) u LEFT JOIN r ON r.url IS NOT DISTINCT FROM u.url),
l AS (SELECT regexp_replace(source_file, '^.*/', '') AS file_name, count(*) AS n, sum(b) AS bytes
      FROM (SELECT source_file, line_no, max(coalesce(strlen(line), 0)) + 1 AS b FROM all_lines GROUP BY 1, 2) GROUP BY 1),
c AS (SELECT file_name, max(size) AS copied_size FROM shared_listing GROUP BY 1)
SELECT url, g.file_name, expected_size, coalesce(n, 0) AS landed_lines, CAST(coalesce(bytes, 0) AS BIGINT) AS landed_bytes, copied_size,
       CASE WHEN NOT EXISTS (SELECT 1 FROM ok WHERE ok.url IS NOT DISTINCT FROM g.url) THEN 'not_fetched'
            WHEN g.file_name IS NULL THEN 'no_file' WHEN coalesce(n, 0) = 0 THEN 'not_landed'
            WHEN expected_size IS NULL OR bytes <> expected_size THEN 'landed_differs'
            WHEN copied_size IS NULL THEN 'not_copied' WHEN copied_size <> expected_size THEN 'copy_differs' ELSE 'complete' END AS status
FROM g LEFT JOIN l USING (file_name) LEFT JOIN c USING (file_name)
