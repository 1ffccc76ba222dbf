, e AS (SELECT DISTINCT cnpj, data_origem_arquivo AS m, cnpj_ordem AS o, matriz_filial AS k FROM silver_establishments
        WHERE cnpj IS NOT NULL AND data_origem_arquivo IS NOT NULL),
months AS (SELECT DISTINCT m FROM e),
b AS (SELECT DISTINCT cnpj, m, o FROM e WHERE k = 2 AND o IS NOT NULL),
keys AS (SELECT cnpj, m FROM e
         UNION SELECT b.cnpj, n.m FROM b JOIN months n ON n.m = b.m + INTERVAL 1 MONTH
         UNION SELECT e.cnpj, n.m FROM e JOIN months n ON n.m = e.m + INTERVAL 1 MONTH)
SELECT cnpj, m AS data_origem_arquivo,
       (SELECT count(DISTINCT o) FROM e WHERE e.cnpj = keys.cnpj AND e.m = keys.m AND k = 1) AS head_offices,
       (SELECT count(*) FROM b WHERE b.cnpj = keys.cnpj AND b.m = keys.m) AS branches,
       CASE WHEN m - INTERVAL 1 MONTH IN (SELECT m FROM months) THEN
         (SELECT count(*) FROM b WHERE b.cnpj = keys.cnpj AND b.m = keys.m
            AND (b.cnpj, b.m - INTERVAL 1 MONTH, b.o) NOT IN (SELECT (cnpj, CAST(m AS TIMESTAMP), o) FROM b)) END AS branches_opened,
       CASE WHEN m - INTERVAL 1 MONTH IN (SELECT m FROM months) THEN
         (SELECT count(*) FROM b WHERE b.cnpj = keys.cnpj AND b.m = keys.m - INTERVAL 1 MONTH
            AND (b.cnpj, b.m + INTERVAL 1 MONTH, b.o) NOT IN (SELECT (cnpj, CAST(m AS TIMESTAMP), o) FROM b)) END AS branches_closed
FROM keys
