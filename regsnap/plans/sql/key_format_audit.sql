, keys AS (
  SELECT 'empresas' AS dataset, NULLIF(f[1], '') AS k FROM company_fields
  UNION ALL SELECT 'socios', NULLIF(f[1], '') FROM partner_fields
  UNION ALL SELECT 'estabelecimentos', NULLIF(f[1], '') FROM establishment_fields),
faults AS (
  SELECT dataset, CASE WHEN k IS NULL THEN 'missing'
                       WHEN NOT regexp_full_match(k, '[0-9]+') THEN 'not_digits'
                       WHEN length(k) <> 8 THEN 'wrong_length' END AS fault
  FROM keys)
SELECT dataset, fault, count(*) AS rows FROM faults WHERE fault IS NOT NULL GROUP BY dataset, fault
