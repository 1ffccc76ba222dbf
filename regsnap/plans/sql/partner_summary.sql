SELECT cnpj, data_origem_arquivo,
       count(DISTINCT CASE WHEN nome_socio IS NOT NULL THEN (documento_socio, nome_socio) END) AS partners,
       bool_or(coalesce(documento_socio = '***999999**', false)) AS any_foreign,
       count(*) AS partner_rows
FROM silver_partners
WHERE cnpj IS NOT NULL AND data_origem_arquivo IS NOT NULL
GROUP BY cnpj, data_origem_arquivo
