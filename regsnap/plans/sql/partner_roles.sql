, g AS (SELECT data_origem_arquivo, codigo_qualificacao_socio,
               count(DISTINCT (cnpj, documento_socio, nome_socio)) AS partners
        FROM silver_partners WHERE data_origem_arquivo IS NOT NULL GROUP BY 1, 2)
SELECT g.data_origem_arquivo, g.codigo_qualificacao_socio, l.label, g.partners
FROM g LEFT JOIN lookup_codes l ON l.kind = 'qualificacao' AND l.code = g.codigo_qualificacao_socio
