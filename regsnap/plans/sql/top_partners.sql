, g AS (SELECT documento_socio, nome_socio, count(DISTINCT cnpj) AS companies FROM silver_partners
        WHERE data_origem_arquivo = DATE '2025-01-01' AND tipo_socio = 2 AND cnpj IS NOT NULL
          AND documento_socio IS NOT NULL AND nome_socio IS NOT NULL GROUP BY 1, 2),
r AS (SELECT CAST(row_number() OVER (ORDER BY companies DESC, documento_socio COLLATE "C", nome_socio COLLATE "C") AS INT) AS rank, * FROM g)
SELECT rank, documento_socio, nome_socio, companies FROM r WHERE rank <= 100
