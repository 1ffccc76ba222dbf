, r AS (
  SELECT source_file, line_no, line,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS cnpj,
         CASE WHEN len(f) < 7 THEN ['too_few_fields']
              ELSE list_sort(list_filter([
                 CASE WHEN NULLIF(f[1], '') IS NULL THEN 'missing:cnpj' END,
                 CASE WHEN NULLIF(f[1], '') IS NOT NULL AND NOT regexp_full_match(f[1], '[0-9]+') THEN 'invalid:cnpj' END,
                 CASE WHEN NULLIF(f[5], '') IS NOT NULL AND (NOT regexp_full_match(f[5], '([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]{1,2})?')
                           OR TRY_CAST(replace(replace(f[5], '.', ''), ',', '.') AS DECIMAL(15,2)) IS NULL) THEN 'invalid:capital_social' END,
                 CASE WHEN NOT regexp_full_match(token, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'invalid:data_origem_arquivo' END],
                 lambda x: x IS NOT NULL)) END AS reasons
  FROM company_fields)
SELECT source_file, line_no, line, cnpj, len(reasons) = 0 AS accepted, reasons FROM r
