SELECT summary_date AS report_date,
       game_name,
       count(DISTINCT profile_id) AS player_cnt,
       count(DISTINCT profile_id) FILTER (free_bet_qty > 0) AS free_player_cnt,
       sum(total_bet_qty)::BIGINT AS games_played_cnt,
       sum(total_bet_amt)::DECIMAL(28, 2) AS stake_amt,
       sum(total_payout)::DECIMAL(28, 2) AS base_win_amt,
       sum(withheld_tax_amt)::DECIMAL(28, 2) AS tax_player_income_amt,
       sum(cancelled_bet_amt)::DECIMAL(28, 2) AS refund_amt,
       sum(ggr)::DECIMAL(28, 2) AS revenue_amt
FROM casino_kpi
WHERE summary_date IS NOT NULL
GROUP BY ALL
