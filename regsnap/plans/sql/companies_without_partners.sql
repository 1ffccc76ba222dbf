SELECT c.cnpj, c.data_origem_arquivo, max(c.cod_porte) AS cod_porte
FROM silver_companies c
WHERE c.cnpj IS NOT NULL AND c.data_origem_arquivo IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_partners p
                  WHERE p.cnpj = c.cnpj AND p.data_origem_arquivo = c.data_origem_arquivo)
GROUP BY c.cnpj, c.data_origem_arquivo
