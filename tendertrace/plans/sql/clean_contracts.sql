SELECT feed_id, contract_id, coalesce(valor_inicial, 0)::DECIMAL(18,2) AS initial_value,
       coalesce(valor_global, 0)::DECIMAL(18,2) AS total_value,
       coalesce(valor_parcelas, 0)::DECIMAL(18,2) AS installment_value,
       signed_on, starts_on, ends_on, published_on,
       list_count([data_assinatura, data_vigencia_inicio, data_vigencia_fim, data_publicacao])
           - list_count([signed_on, starts_on, ends_on, published_on]) AS n_bad_dates
FROM contract_feed
JOIN typed_feed USING (feed_id)
