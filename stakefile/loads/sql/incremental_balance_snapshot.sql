WITH ledger AS (
    SELECT *,
           coalesce(deposit_amt, 0)::DECIMAL(28, 2) - coalesce(withdrawal_amt, 0) AS amount,
           CASE WHEN loaded_at <= TIMESTAMP '2024-01-15 02:00:00' THEN 1
                WHEN loaded_at <= TIMESTAMP '2024-01-16 02:00:00' THEN 2
                ELSE 3 END AS arrived_in,
           unnest([1, 2, 3]) AS run_no
    FROM cashier
    WHERE summary_date IS NOT NULL
)
SELECT run_no,
       profile_id,
       payment_method,
       CASE WHEN min(arrived_in) = run_no THEN 'insert'
            WHEN max(arrived_in) = run_no THEN 'update'
            ELSE 'keep' END AS change_kind,
       sum(if(arrived_in = run_no, amount, 0))::DECIMAL(28, 2) AS change_amt,
       sum(amount)::DECIMAL(28, 2) AS balance_amt,
       max(summary_date) AS last_summary_date
FROM ledger
WHERE arrived_in <= run_no
GROUP BY run_no, profile_id, payment_method
