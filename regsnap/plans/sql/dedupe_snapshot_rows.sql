SELECT data_carga_dados, data_origem_arquivo, cnpj, razao_social, natureza_juridica,
       qualificao_responsavel, capital_social, cod_porte
FROM (SELECT *, row_number() OVER (PARTITION BY cnpj, data_origem_arquivo
                                   ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
      FROM silver_companies WHERE cnpj IS NOT NULL AND data_origem_arquivo IS NOT NULL)
WHERE rn = 1
