SELECT @month(transaction_date) AS period,
       CASE WHEN is_kept THEN coalesce(exception_type, 'payout') ELSE 'superseded' END AS outcome,
       count(*) AS row_count,
       coalesce(sum(net_amount), 0)::DECIMAL(28, 2) AS amount
FROM ranked_transactions
GROUP BY 1, 2
