WITH pairs AS (
    SELECT summary_date - DATE '2024-01-15' AS days_after, *
    FROM cashier LEFT JOIN player_dim USING (profile_id)
)
SELECT DATE '2024-01-15' AS report_date,
       profile_id,
       registration_date,
       payment_method,
       if(bool_or(days_after = 0), DATE '2024-01-15', registration_date::DATE) AS summary_date,
       coalesce(sum(deposit_amt) FILTER (days_after < 0)
                - sum(withdrawal_amt) FILTER (days_after < 0), 0)::DECIMAL(28, 2)
           AS opening_balance,
       coalesce(sum(deposit_amt) FILTER (days_after = 0), 0)::DECIMAL(28, 2) AS deposit_amt,
       coalesce(sum(withdrawal_amt) FILTER (days_after = 0), 0)::DECIMAL(28, 2) AS withdrawal_amt,
       coalesce(sum(deposit_amt) FILTER (days_after <= 0)
                - sum(withdrawal_amt) FILTER (days_after <= 0), 0)::DECIMAL(28, 2)
           AS closing_balance
FROM pairs
GROUP BY profile_id, registration_date, payment_method
