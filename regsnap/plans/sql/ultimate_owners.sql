, edges AS (
  SELECT DISTINCT cnpj AS owned, CAST(substr(documento_socio, 1, 8) AS BIGINT) AS owner
  FROM silver_partners
  WHERE data_origem_arquivo = DATE '2025-01-01' AND tipo_socio = 1 AND cnpj IS NOT NULL
    AND regexp_full_match(documento_socio, '[0-9]{14}'))
, e AS (SELECT owned, owner FROM edges WHERE owned <> owner),
paths AS (SELECT * FROM (WITH RECURSIVE p(start, node, depth) AS (
            SELECT owned, owner, 1 FROM e
            UNION SELECT p.start, e.owner, p.depth + 1 FROM p JOIN e ON p.node = e.owned
            WHERE p.depth < (SELECT count(*) FROM e))
          SELECT * FROM p))
SELECT start AS cnpj, node AS ultimate_owner, CAST(min(depth) AS INT) AS depth FROM paths
WHERE node NOT IN (SELECT owned FROM e) GROUP BY 1, 2
