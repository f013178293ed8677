-- Hand-entered ties between different known suppliers, each once.
SELECT DISTINCT least(m.src, m.dst) AS src, greatest(m.src, m.dst) AS dst
FROM manual_links m
WHERE m.src <> m.dst
  AND m.src IN (SELECT cnpj_contratada FROM dim_fornecedores)
  AND m.dst IN (SELECT cnpj_contratada FROM dim_fornecedores)
