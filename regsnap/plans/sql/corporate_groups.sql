, edges AS (
  SELECT DISTINCT cnpj AS owned, CAST(substr(documento_socio, 1, 8) AS BIGINT) AS owner
  FROM silver_partners
  WHERE data_origem_arquivo = DATE '2025-01-01' AND tipo_socio = 1 AND cnpj IS NOT NULL
    AND regexp_full_match(documento_socio, '[0-9]{14}'))
, und AS (SELECT owned AS src, owner AS dst FROM edges UNION SELECT owner, owned FROM edges),
nodes AS (SELECT owned AS node FROM edges UNION SELECT owner FROM edges),
reach AS (SELECT * FROM (WITH RECURSIVE r(node, other) AS (
            SELECT node, node FROM nodes
            UNION SELECT r.node, u.dst FROM r JOIN und u ON r.other = u.src)
          SELECT * FROM r))
SELECT node AS cnpj, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reach GROUP BY node
