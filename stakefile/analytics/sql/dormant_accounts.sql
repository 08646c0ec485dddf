WITH activity AS (
    SELECT profile_id, max(summary_date) AS last_active_date
    FROM (FROM cashier UNION ALL BY NAME FROM casino_kpi UNION ALL BY NAME FROM sports_kpi)
    WHERE summary_date <= DATE '2024-02-29'
    GROUP BY ALL
)
SELECT profile_id,
       payment_method,
       (coalesce(sum(deposit_amt), 0) - coalesce(sum(withdrawal_amt), 0))::DECIMAL(28, 2)
           AS balance_amt,
       last_active_date,
       (DATE '2024-02-29' - last_active_date)::INTEGER AS idle_days
FROM cashier JOIN activity USING (profile_id)
WHERE summary_date <= DATE '2024-02-29'
GROUP BY profile_id, payment_method, last_active_date
HAVING balance_amt > 0 AND idle_days >= 30
