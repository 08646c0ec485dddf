WITH ledger AS (
    SELECT *,
           if(summary_date IS NULL, 0,
              coalesce(deposit_amt, 0)::DECIMAL(28, 2) - coalesce(withdrawal_amt, 0)) AS amount,
           sum(amount) OVER (PARTITION BY profile_id, payment_method ORDER BY loaded_at) AS running
    FROM cashier
)
SELECT profile_id,
       payment_method,
       count(*) AS row_cnt,
       sum(amount)::DECIMAL(28, 2) AS balance_amt,
       min(running)::DECIMAL(28, 2) AS lowest_balance_amt,
       min(loaded_at) FILTER (running < 0) AS first_negative_at
FROM ledger
GROUP BY ALL
