, d AS (SELECT DISTINCT cnpj, data_origem_arquivo, documento_socio, nome_socio FROM silver_partners
        WHERE cnpj IS NOT NULL AND data_origem_arquivo IS NOT NULL),
months AS (SELECT DISTINCT data_origem_arquivo AS m FROM d),
valid AS (SELECT m FROM months WHERE m - INTERVAL 1 MONTH IN (SELECT m FROM months))
SELECT c.cnpj, c.data_origem_arquivo, c.documento_socio, c.nome_socio, 'entered' AS change
FROM d c JOIN valid v ON c.data_origem_arquivo = v.m
WHERE NOT EXISTS (SELECT 1 FROM d p WHERE p.cnpj = c.cnpj AND p.data_origem_arquivo = c.data_origem_arquivo - INTERVAL 1 MONTH
                  AND p.documento_socio IS NOT DISTINCT FROM c.documento_socio AND p.nome_socio IS NOT DISTINCT FROM c.nome_socio)
UNION ALL
SELECT p.cnpj, CAST(p.data_origem_arquivo + INTERVAL 1 MONTH AS DATE), p.documento_socio, p.nome_socio, 'left'
FROM d p JOIN valid v ON p.data_origem_arquivo + INTERVAL 1 MONTH = v.m
WHERE NOT EXISTS (SELECT 1 FROM d c WHERE c.cnpj = p.cnpj AND c.data_origem_arquivo = p.data_origem_arquivo + INTERVAL 1 MONTH
                  AND c.documento_socio IS NOT DISTINCT FROM p.documento_socio AND c.nome_socio IS NOT DISTINCT FROM p.nome_socio)
