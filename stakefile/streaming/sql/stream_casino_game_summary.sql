SELECT summary_date AS report_date,
       game_name,
       count(DISTINCT profile_id) AS player_cnt,
       sum(total_bet_qty)::BIGINT AS games_played_cnt,
       sum(total_bet_amt)::DECIMAL(28, 2) AS stake_amt,
       sum(total_payout)::DECIMAL(28, 2) AS base_win_amt,
       sum(ggr)::DECIMAL(28, 2) AS revenue_amt
FROM casino_kpi
WHERE summary_date IS NOT NULL
GROUP BY ALL
