, c AS (SELECT DISTINCT cod_porte, cnpj, data_origem_arquivo, capital_social FROM silver_companies
        WHERE cod_porte IN (1, 3, 5) AND capital_social IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY cod_porte ORDER BY capital_social DESC, cnpj ASC,
                                         data_origem_arquivo DESC NULLS LAST) AS INT) AS rank FROM c)
SELECT cod_porte, rank, cnpj, data_origem_arquivo, capital_social FROM r WHERE rank <= 50
