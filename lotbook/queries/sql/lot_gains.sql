-- Every match of a sale and a lot, under both methods.
-- uses: trades, lot_remainders
SELECT method, sale.seq AS sell_seq, buy_seq, sale.ticker, drawn::DOUBLE AS quantity,
       (sale.date::DATE - lot.date::DATE)::INT AS days_held,
       drawn::DOUBLE * (sale.px - sale.fee / sale.shares::DOUBLE) AS proceeds_qc,
       drawn::DOUBLE * lot.px + if(remaining = 0, lot.fee, 0) AS cost_qc,
       proceeds_qc - cost_qc AS gain_qc, proceeds_qc * sale.to_sgd - cost_qc * lot.to_sgd AS gain_gc
FROM lot_remainders r JOIN trades sale ON sale.seq = r.seq JOIN trades lot ON lot.seq = r.buy_seq
WHERE drawn > 0
