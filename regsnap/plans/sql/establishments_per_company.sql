, g AS (SELECT cnpj, data_origem_arquivo,
               count(DISTINCT CASE WHEN matriz_filial = 1 THEN cnpj_ordem END) AS head_offices,
               count(DISTINCT CASE WHEN matriz_filial = 2 THEN cnpj_ordem END) AS branches
        FROM silver_establishments WHERE cnpj IS NOT NULL AND data_origem_arquivo IS NOT NULL GROUP BY 1, 2)
SELECT g.*, EXISTS (SELECT 1 FROM silver_companies c WHERE c.cnpj = g.cnpj AND c.data_origem_arquivo = g.data_origem_arquivo) AS has_company
FROM g
