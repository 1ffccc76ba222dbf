, g AS (SELECT data_origem_arquivo, natureza_juridica, count(DISTINCT cnpj) AS companies
        FROM silver_companies WHERE cnpj IS NOT NULL GROUP BY 1, 2)
SELECT g.data_origem_arquivo, g.natureza_juridica, l.label, g.companies
FROM g LEFT JOIN lookup_codes l ON l.kind = 'natureza' AND l.code = g.natureza_juridica
