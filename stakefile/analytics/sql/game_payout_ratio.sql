WITH weeks AS (
    SELECT DISTINCT
           summary_date AS report_date,
           game_name,
           count(DISTINCT profile_id) OVER week AS player_cnt,
           (coalesce(sum(total_bet_amt) OVER week, 0)
            - coalesce(sum(cancelled_bet_amt) OVER week, 0))::DECIMAL(28, 2) AS net_stake_amt,
           coalesce(sum(total_payout) OVER week, 0)::DECIMAL(28, 2) AS win_amt
    FROM casino_kpi
    WHERE summary_date IS NOT NULL
    WINDOW week AS (PARTITION BY game_name ORDER BY summary_date RANGE INTERVAL 6 DAYS PRECEDING)
)
SELECT *, if(net_stake_amt > 0, win_amt::DOUBLE / net_stake_amt::DOUBLE, NULL) AS payout_ratio
FROM weeks
