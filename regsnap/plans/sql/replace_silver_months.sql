SELECT 'empresas' AS dataset, data_origem_arquivo, count(*) AS rows, count(DISTINCT data_carga_dados) AS load_dates
FROM silver_companies WHERE data_origem_arquivo IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'socios', data_origem_arquivo, count(*), count(DISTINCT data_carga_dados)
FROM silver_partners WHERE data_origem_arquivo IS NOT NULL GROUP BY 1, 2
