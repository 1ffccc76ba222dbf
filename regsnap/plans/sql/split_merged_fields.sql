SELECT cnpj, data_origem_arquivo, razao_social, string_split(razao_social, ';') AS parts,
       translate(array_to_string(string_split(razao_social, ';'), ', '), '[]', '') AS flattened
FROM silver_companies WHERE razao_social LIKE '%;%'
