SELECT data_origem_arquivo, tipo_socio,
       CASE WHEN documento_socio IS NULL THEN 'missing'
            WHEN documento_socio = '***999999**' THEN 'foreign'
            WHEN regexp_full_match(documento_socio, '\*\*\*[0-9]{6}\*\*') THEN 'masked_person'
            WHEN regexp_full_match(documento_socio, '[0-9]{14}') THEN 'company'
            ELSE 'other' END AS kind,
       count(*) AS rows
FROM silver_partners GROUP BY 1, 2, 3
