SELECT summary_date AS report_date,
       payment_method,
       count(DISTINCT profile_id) AS player_cnt,
       sum(coalesce(deposit_amt, 0))::DECIMAL(28, 2) AS deposit_amt,
       sum(coalesce(withdrawal_amt, 0))::DECIMAL(28, 2) AS withdrawal_amt,
       sum(coalesce(deposit_amt, 0) - coalesce(withdrawal_amt, 0))::DECIMAL(28, 2) AS net_amt
FROM cashier
WHERE summary_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-30'
GROUP BY ALL
