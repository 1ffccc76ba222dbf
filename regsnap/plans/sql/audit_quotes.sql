SELECT DISTINCT cnpj, data_origem_arquivo, razao_social FROM silver_companies WHERE razao_social LIKE '%"%'
