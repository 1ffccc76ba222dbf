, names AS (SELECT DISTINCT cnpj, upper(regexp_replace(strip_accents(razao_social), '[^A-Za-z0-9]', '', 'g')) AS folded
            FROM silver_companies WHERE cnpj IS NOT NULL),
owners AS (SELECT documento_socio, nome_socio, count(DISTINCT cnpj) AS companies,
                  upper(regexp_replace(strip_accents(nome_socio), '[^A-Za-z0-9]', '', 'g')) AS folded,
                  CASE WHEN regexp_full_match(documento_socio, '[0-9]{14} *')
                       THEN CAST(substr(documento_socio, 1, 8) AS BIGINT) END AS k
           FROM silver_partners WHERE tipo_socio = 1 GROUP BY documento_socio, nome_socio),
linked AS (SELECT *, k IS NOT NULL AND k IN (SELECT cnpj FROM names) AS by_document,
                  (SELECT count(DISTINCT n.cnpj) FROM names n WHERE n.folded = o.folded AND n.folded <> '') AS found,
                  (SELECT min(n.cnpj) FROM names n WHERE n.folded = o.folded AND n.folded <> '') AS named,
                  (SELECT count(*) FROM names n WHERE n.folded = o.folded AND n.folded <> '' AND n.cnpj = o.k) > 0 AS agrees
           FROM owners o)
SELECT documento_socio, nome_socio,
       CASE WHEN by_document THEN k WHEN found = 1 THEN named END AS owner_cnpj,
       CASE WHEN by_document THEN 'document' WHEN found = 1 THEN 'name' WHEN found > 1 THEN 'ambiguous' ELSE 'none' END AS matched_by,
       CASE WHEN by_document THEN agrees END AS name_agrees, companies
FROM linked
