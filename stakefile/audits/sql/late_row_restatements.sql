WITH marked AS (
    SELECT *, loaded_at <= (summary_date + 1) + TIME '02:00:00' AS on_time
    FROM casino_kpi
    WHERE summary_date IS NOT NULL
)
SELECT summary_date AS report_date,
       game_name,
       count(*) FILTER (NOT on_time) AS late_row_cnt,
       max(loaded_at) FILTER (NOT on_time) AS last_loaded_at,
       count(DISTINCT profile_id) FILTER (on_time) AS on_time_player_cnt,
       count(DISTINCT profile_id) AS final_player_cnt,
       coalesce(sum(total_bet_amt) FILTER (on_time), 0)::DECIMAL(28, 2) AS on_time_stake_amt,
       coalesce(sum(total_bet_amt), 0)::DECIMAL(28, 2) AS final_stake_amt,
       coalesce(sum(ggr) FILTER (on_time), 0)::DECIMAL(28, 2) AS on_time_revenue_amt,
       coalesce(sum(ggr), 0)::DECIMAL(28, 2) AS final_revenue_amt
FROM marked
GROUP BY summary_date, game_name
HAVING late_row_cnt > 0
