SELECT summary_date AS report_date,
       game_name,
       count(DISTINCT profile_id) AS player_cnt,
       sum(total_bet_amt)::DECIMAL(28, 2) AS stake_amt,
       sum(total_payout)::DECIMAL(28, 2) AS base_win_amt,
       sum(ggr)::DECIMAL(28, 2) AS revenue_amt,
       if(max(max(loaded_at)) OVER (PARTITION BY summary_date) > TIMESTAMP '2024-01-16 02:00:00',
          2, 1) AS run_no
FROM casino_kpi
WHERE summary_date IS NOT NULL
GROUP BY summary_date, game_name
