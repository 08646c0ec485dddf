WITH sides (rule_name, summary_date, profile_id, game_name, stated, computed) AS (
    SELECT 'casino_revenue', summary_date, profile_id, game_name, coalesce(ggr, 0),
           coalesce(total_bet_amt, 0)::DECIMAL(28, 2) - coalesce(total_payout, 0)
           - coalesce(cancelled_bet_amt, 0)
    FROM casino_kpi
    UNION ALL
    SELECT 'sports_revenue', summary_date, profile_id, NULL, coalesce(ggr, 0),
           coalesce(total_to, 0)::DECIMAL(28, 2) - coalesce(total_payout, 0)
           - coalesce(cancelled_to, 0)
    FROM sports_kpi
    UNION ALL
    SELECT 'sports_stake', summary_date, profile_id, NULL, coalesce(total_to, 0),
           coalesce(cash_to, 0)::DECIMAL(28, 2) + coalesce(total_bonus_to, 0)
    FROM sports_kpi
    UNION ALL
    SELECT 'sports_payout', summary_date, profile_id, NULL, coalesce(total_payout, 0),
           coalesce(cash_payout, 0)::DECIMAL(28, 2) + coalesce(bonus_payout, 0)
    FROM sports_kpi
)
SELECT * EXCLUDE (stated, computed),
       stated::DECIMAL(28, 2) AS stated_amt,
       computed::DECIMAL(28, 2) AS computed_amt,
       (stated - computed)::DECIMAL(28, 2) AS difference_amt
FROM sides
WHERE stated != computed
