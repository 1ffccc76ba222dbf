SELECT DISTINCT 'empresas' AS dataset, cnpj, data_origem_arquivo, razao_social AS name FROM silver_companies
WHERE regexp_matches(razao_social, '�|[ÃÂ][\x{80}-\x{BF}€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]')
UNION
SELECT DISTINCT 'socios', cnpj, data_origem_arquivo, nome_socio FROM silver_partners
WHERE regexp_matches(nome_socio, '�|[ÃÂ][\x{80}-\x{BF}€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]')
