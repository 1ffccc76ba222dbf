SELECT documento_socio, count(DISTINCT nome_socio) AS names, count(DISTINCT cnpj) AS companies
FROM silver_partners
WHERE data_origem_arquivo = DATE '2025-01-01' AND tipo_socio = 2 AND nome_socio IS NOT NULL
  AND regexp_full_match(documento_socio, '\*\*\*[0-9]{6}\*\*')
GROUP BY documento_socio HAVING count(DISTINCT nome_socio) >= 2
