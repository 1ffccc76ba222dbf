, m AS (SELECT * FROM silver_partners WHERE data_origem_arquivo = DATE '2025-01-01' AND cnpj IS NOT NULL),
e AS (SELECT DISTINCT cnpj AS owned, CAST(substr(documento_socio, 1, 8) AS BIGINT) AS owner FROM m
      WHERE tipo_socio = 1 AND regexp_full_match(documento_socio, '[0-9]{14}')
        AND cnpj <> CAST(substr(documento_socio, 1, 8) AS BIGINT)),
direct AS (SELECT DISTINCT cnpj FROM m WHERE documento_socio = '***999999**'),
paths AS (SELECT * FROM (WITH RECURSIVE p(start, node, depth) AS (
            SELECT cnpj, cnpj, 0 FROM (SELECT cnpj FROM direct UNION SELECT owned FROM e)
            UNION SELECT p.start, e.owner, p.depth + 1 FROM p JOIN e ON p.node = e.owned
            WHERE p.depth < (SELECT count(*) FROM e))
          SELECT * FROM p)),
hits AS (SELECT start, depth, min(node) AS f FROM paths WHERE node IN (SELECT cnpj FROM direct) GROUP BY start, depth)
SELECT start AS cnpj, CAST(min(depth) AS INT) AS depth, arg_min(f, depth) AS foreign_company FROM hits GROUP BY start
