-- Each supplier once per tender it bid in.
SELECT tender_id, supplier_id, bool_or(coalesce(won, false)) AS won
FROM bids
WHERE supplier_id IS NOT NULL
GROUP BY ALL
