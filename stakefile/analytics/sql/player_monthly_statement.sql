WITH everything AS (
    FROM cashier UNION ALL BY NAME FROM casino_kpi UNION ALL BY NAME FROM sports_kpi
), months AS (
    SELECT profile_id,
           date_trunc('month', summary_date)::DATE AS month_start,
           sum(coalesce(deposit_amt, 0))::DECIMAL(28, 2) AS deposit_amt,
           sum(coalesce(withdrawal_amt, 0))::DECIMAL(28, 2) AS withdrawal_amt,
           sum(coalesce(total_bet_amt, total_to, 0))::DECIMAL(28, 2) AS stake_amt,
           sum(coalesce(total_payout, 0))::DECIMAL(28, 2) AS win_amt,
           sum(coalesce(cancelled_bet_amt, cancelled_to, 0))::DECIMAL(28, 2) AS refund_amt,
           sum(coalesce(withheld_tax_amt, withheld_tax, 0))::DECIMAL(28, 2) AS tax_amt
    FROM everything
    WHERE profile_id IS NOT NULL AND summary_date IS NOT NULL
    GROUP BY ALL
), running AS (
    SELECT *,
           deposit_amt - withdrawal_amt - stake_amt + win_amt + refund_amt - tax_amt AS change,
           sum(change) OVER (PARTITION BY profile_id ORDER BY month_start) AS closing
    FROM months
)
SELECT profile_id, month_start, (closing - change)::DECIMAL(28, 2) AS opening_amt,
       deposit_amt, withdrawal_amt, stake_amt, win_amt, refund_amt, tax_amt,
       closing::DECIMAL(28, 2) AS closing_amt
FROM running
