WITH ledger AS (
    SELECT profile_id, payment_method, summary_date - DATE '2024-01-15' AS days_after,
           coalesce(deposit_amt, 0)::DECIMAL(28, 2) AS paid_in,
           coalesce(withdrawal_amt, 0) AS taken_out
    FROM cashier
)
SELECT DATE '2024-01-15' AS report_date,
       profile_id,
       payment_method,
       unnest(['RRI_deposit', 'RRI_withdrawal']) AS trans_type,
       'RRI_online' AS trans_class,
       'RRI_realMoney' AS funds_type,
       unnest([sum(if(days_after = 0, paid_in, 0)), sum(if(days_after = 0, taken_out, 0))])
           ::DECIMAL(28, 2) AS trans_amt,
       sum(if(days_after < 0, paid_in - taken_out, 0))::DECIMAL(28, 2) AS opening_balance,
       sum(if(days_after <= 0, paid_in - taken_out, 0))::DECIMAL(28, 2) AS closing_balance,
       'UGX' AS currency_code
FROM ledger
GROUP BY profile_id, payment_method
