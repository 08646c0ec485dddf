WITH games AS (
    SELECT created::DATE AS summary_date, sum(total_games)::BIGINT AS games_played_cnt
    FROM bet JOIN bet_slip USING (bet_id)
    GROUP BY ALL
)
SELECT summary_date AS report_date,
       count(DISTINCT profile_id) AS player_cnt,
       sum(total_bet_qty)::BIGINT AS bets_placed_cnt,
       games_played_cnt,
       sum(total_to)::DECIMAL(28, 2) AS stake_amt,
       sum(free_to)::DECIMAL(28, 2) AS free_stake_amt,
       sum(cancelled_to)::DECIMAL(28, 2) AS refund_amt,
       sum(total_payout)::DECIMAL(28, 2) AS base_win_amt,
       sum(withheld_tax)::DECIMAL(28, 2) AS tax_player_income_amt,
       sum(ggr)::DECIMAL(28, 2) AS revenue_amt,
       sum(cash_to)::DECIMAL(28, 2) AS cash_wager_amt,
       sum(cash_payout)::DECIMAL(28, 2) AS cash_win_amt,
       sum(total_bonus_to)::DECIMAL(28, 2) AS bonus_wager_amt,
       sum(bonus_payout)::DECIMAL(28, 2) AS bonus_win_amt
FROM sports_kpi LEFT JOIN games USING (summary_date)
WHERE summary_date IS NOT NULL
GROUP BY ALL
