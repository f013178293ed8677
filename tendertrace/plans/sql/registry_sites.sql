-- Each establishment once, with empty text for unknown address fields.
SELECT DISTINCT cnpj_basico || cnpj_ordem || cnpj_dv AS tax_digits,
       trim(concat(tipo_logradouro, ' ', logradouro), ' ') AS street, concat(numero) AS house_number,
       concat(bairro) AS district, concat(municipio) AS town, concat(uf) AS state
FROM estabelecimento
