WITH withdrawals AS (
    SELECT profile_id,
           summary_date AS withdrawal_date,
           lag(summary_date) OVER (PARTITION BY profile_id ORDER BY summary_date) AS previous_date,
           sum(withdrawal_amt)::DECIMAL(28, 2) AS withdrawn
    FROM cashier
    WHERE summary_date IS NOT NULL
    GROUP BY profile_id, summary_date
    HAVING withdrawn > 0
), periods AS (
    SELECT profile_id,
           withdrawal_date,
           previous_date,
           sum(deposit_amt)::DECIMAL(28, 2) AS deposit_amt,
           sum(coalesce(total_bet_amt, total_to, 0))::DECIMAL(28, 2) AS stake_amt,
           withdrawn AS withdrawal_amt
    FROM withdrawals
    JOIN (FROM cashier UNION ALL BY NAME FROM casino_kpi UNION ALL BY NAME FROM sports_kpi)
        USING (profile_id)
    WHERE summary_date <= withdrawal_date
      AND (previous_date IS NULL OR summary_date > previous_date)
    GROUP BY profile_id, withdrawal_date, previous_date, withdrawn
)
SELECT * FROM periods WHERE deposit_amt > 0 AND stake_amt < deposit_amt * 0.1
