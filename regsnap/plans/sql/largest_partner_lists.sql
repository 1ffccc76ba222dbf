, g AS (SELECT cnpj, count(DISTINCT CASE WHEN nome_socio IS NOT NULL THEN (documento_socio, nome_socio) END) AS partners
        FROM silver_partners WHERE data_origem_arquivo = DATE '2025-01-01' AND cnpj IS NOT NULL GROUP BY cnpj),
r AS (SELECT CAST(row_number() OVER (ORDER BY partners DESC, cnpj) AS INT) AS rank, * FROM g)
SELECT rank, cnpj, partners FROM r WHERE rank <= 20
