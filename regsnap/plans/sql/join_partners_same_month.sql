SELECT c.cnpj, c.data_origem_arquivo, c.razao_social, c.cod_porte, c.capital_social,
       p.tipo_socio, p.nome_socio, p.documento_socio, p.codigo_qualificacao_socio
FROM silver_companies c JOIN silver_partners p
  ON c.cnpj = p.cnpj AND c.data_origem_arquivo = p.data_origem_arquivo
