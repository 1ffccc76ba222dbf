SELECT data_origem_arquivo, count(*) AS rows,
       count(*) FILTER (WHERE documento_socio LIKE '%*%') AS masked,
       count(*) FILTER (WHERE documento_socio = '***999999**') AS foreign,
       count(*) FILTER (WHERE documento_socio IS NULL) AS missing
FROM silver_partners GROUP BY data_origem_arquivo
