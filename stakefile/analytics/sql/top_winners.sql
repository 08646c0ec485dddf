WITH players AS (
    SELECT date_trunc('month', summary_date)::DATE AS month_start,
           game_name,
           profile_id,
           (coalesce(sum(total_payout), 0) + coalesce(sum(cancelled_bet_amt), 0)
            - coalesce(sum(total_bet_amt), 0))::DECIMAL(28, 2) AS net_win_amt,
           coalesce(sum(withheld_tax_amt), 0)::DECIMAL(28, 2) AS tax_amt
    FROM casino_kpi
    WHERE summary_date IS NOT NULL AND profile_id IS NOT NULL
    GROUP BY month_start, game_name, profile_id
)
SELECT month_start,
       game_name,
       (row_number() OVER (game ORDER BY net_win_amt DESC, profile_id))::INTEGER AS place,
       profile_id,
       net_win_amt,
       tax_amt,
       net_win_amt::DOUBLE / (sum(net_win_amt) OVER game)::DOUBLE AS win_share
FROM players
WHERE net_win_amt > 0
WINDOW game AS (PARTITION BY month_start, game_name)
QUALIFY place <= 10
