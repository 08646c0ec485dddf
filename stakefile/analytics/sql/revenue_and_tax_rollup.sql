WITH play AS (
    SELECT strftime(summary_date, '%Y-%m') AS month, 'casino' AS kind, profile_id,
           total_bet_amt AS stake, total_payout, cancelled_bet_amt AS refund,
           withheld_tax_amt AS tax, ggr
    FROM casino_kpi
    UNION ALL
    SELECT strftime(summary_date, '%Y-%m'), 'sports', profile_id,
           total_to, total_payout, cancelled_to, withheld_tax, ggr
    FROM sports_kpi
)
SELECT coalesce(month, 'all') AS period,
       coalesce(kind, 'all') AS product,
       count(DISTINCT profile_id) AS player_cnt,
       coalesce(sum(stake), 0)::DECIMAL(28, 2) AS stake_amt,
       coalesce(sum(total_payout), 0)::DECIMAL(28, 2) AS win_amt,
       coalesce(sum(refund), 0)::DECIMAL(28, 2) AS refund_amt,
       coalesce(sum(tax), 0)::DECIMAL(28, 2) AS tax_amt,
       coalesce(sum(ggr), 0)::DECIMAL(28, 2) AS revenue_amt
FROM play
WHERE month IS NOT NULL
GROUP BY CUBE (month, kind)
HAVING count(*) > 0
