WITH ledger_on_each_day AS (
    SELECT DATE '2024-01-01' + unnest(range(30))::INTEGER AS report_date,
           coalesce(deposit_amt, 0)::DECIMAL(28, 2) - coalesce(withdrawal_amt, 0) AS change_amt,
           *
    FROM cashier
), players AS (
    SELECT profile_id, min(registration_date) AS registration_date FROM player_dim GROUP BY ALL
)
SELECT report_date,
       profile_id,
       payment_method,
       registration_date,
       count(*) FILTER (summary_date = report_date) > 0 AS active,
       sum(if(summary_date < report_date, change_amt, 0))::DECIMAL(28, 2) AS opening_balance,
       coalesce(sum(deposit_amt) FILTER (summary_date = report_date), 0)::DECIMAL(28, 2)
           AS deposit_amt,
       coalesce(sum(withdrawal_amt) FILTER (summary_date = report_date), 0)::DECIMAL(28, 2)
           AS withdrawal_amt,
       sum(if(summary_date <= report_date, change_amt, 0))::DECIMAL(28, 2) AS closing_balance
FROM ledger_on_each_day LEFT JOIN players USING (profile_id)
GROUP BY report_date, profile_id, payment_method, registration_date
