-- Each supplier with what its tax id says about it.
SELECT cnpj_contratada AS supplier_id, nome_contratada AS supplier,
       coalesce(nome_razao_social, nome_contratada) AS legal_name,
       regexp_replace(cnpj_contratada, '[^0-9]', '', 'g') AS tax_digits,
       if(length(tax_digits) = 14, 'PJ', 'PF') AS person_type,
       CASE WHEN length(tax_digits) = 14 THEN left(tax_digits, 8) END AS root
FROM dim_fornecedores
