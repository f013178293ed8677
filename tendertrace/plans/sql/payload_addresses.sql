WITH answers AS (
    SELECT tax_digits, status, try_cast(body AS JSON) AS answer
    FROM lookup_responses
    QUALIFY row_number() OVER (PARTITION BY tax_digits ORDER BY response_id) = 1
), lines AS (
    SELECT *,
           concat(answer ->> 'descricao_tipo_de_logradouro', ' ', answer ->> 'logradouro') AS street,
           concat(regexp_replace(street, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ', ', answer ->> 'numero', ' - ',
                  answer ->> 'bairro', ', ', answer ->> 'municipio', '/', answer ->> 'uf') AS line
    FROM answers
)
SELECT tax_digits, status,
       CASE WHEN status = 200 AND json_type(answer) = 'OBJECT' AND length(line) >= 10 THEN line END AS address
FROM lines
