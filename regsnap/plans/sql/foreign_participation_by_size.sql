, c AS (SELECT DISTINCT data_origem_arquivo, cod_porte, cnpj FROM silver_companies
        WHERE cnpj IS NOT NULL AND data_origem_arquivo IS NOT NULL),
p AS (SELECT cnpj, data_origem_arquivo, bool_or(coalesce(documento_socio = '***999999**', false)) AS f
      FROM silver_partners WHERE cnpj IS NOT NULL AND data_origem_arquivo IS NOT NULL
      GROUP BY cnpj, data_origem_arquivo)
SELECT c.data_origem_arquivo, c.cod_porte, count(*) AS companies, count(p.f) AS with_partners,
       count(*) FILTER (WHERE p.f) AS with_foreign,
       (count(*) FILTER (WHERE p.f))::DOUBLE / count(*) AS foreign_share
FROM c LEFT JOIN p ON c.cnpj = p.cnpj AND c.data_origem_arquivo = p.data_origem_arquivo
GROUP BY c.data_origem_arquivo, c.cod_porte
