, s AS (SELECT cnpj, min(data_origem_arquivo) AS f, max(data_origem_arquivo) AS l FROM silver_companies
        WHERE cnpj IS NOT NULL AND data_origem_arquivo IS NOT NULL GROUP BY cnpj),
p AS (SELECT DISTINCT cnpj, data_origem_arquivo AS m, documento_socio AS d, nome_socio AS n FROM silver_partners
      WHERE tipo_socio = 2 AND documento_socio IS NOT NULL AND nome_socio IS NOT NULL)
SELECT a.cnpj, b.cnpj AS successor, a.l AS last_seen, b.f AS successor_first_seen, count(*) AS shared_partners
FROM s a JOIN p x ON x.cnpj = a.cnpj AND x.m = a.l JOIN p y ON y.d = x.d AND y.n = x.n JOIN s b ON b.cnpj = y.cnpj AND b.f = y.m
WHERE a.l < (SELECT max(l) FROM s) AND b.f > a.l
GROUP BY ALL
