SELECT NULLIF(f[5], '') AS raw_value, count(*) AS rows
FROM company_fields
WHERE NULLIF(f[5], '') IS NOT NULL
  AND (NOT regexp_full_match(f[5], '([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]{1,2})?')
       OR TRY_CAST(replace(replace(f[5], '.', ''), ',', '.') AS DECIMAL(15,2)) IS NULL)
GROUP BY 1
