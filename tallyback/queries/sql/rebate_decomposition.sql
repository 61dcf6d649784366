SELECT transaction_id, partner_id,
       count(*) AS line_count,
       count(DISTINCT memo) FILTER (net_amount > 0) AS program_count,
       coalesce(sum(net_amount) FILTER (net_amount > 0), 0)::DECIMAL(28, 2) AS credited,
       coalesce(sum(net_amount) FILTER (net_amount < 0), 0)::DECIMAL(28, 2) AS returned,
       (credited + returned)::DECIMAL(28, 2) AS net_amount,
       min(transaction_date) AS first_date,
       max(transaction_date) AS last_date,
       credited > 0 AND credited + returned <= 0 AS fully_reversed
FROM int_rebates
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id, partner_id
