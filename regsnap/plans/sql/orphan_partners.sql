SELECT p.cnpj, p.data_origem_arquivo, count(*) AS partner_rows,
       EXISTS (SELECT 1 FROM silver_companies c WHERE c.cnpj = p.cnpj AND c.data_origem_arquivo IS NOT NULL) AS company_elsewhere
FROM silver_partners p
WHERE p.cnpj IS NOT NULL AND p.data_origem_arquivo IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_companies c
                  WHERE c.cnpj = p.cnpj AND c.data_origem_arquivo = p.data_origem_arquivo)
GROUP BY p.cnpj, p.data_origem_arquivo
