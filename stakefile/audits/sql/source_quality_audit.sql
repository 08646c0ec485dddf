WITH all_rows AS (
    SELECT 'casino_kpi' AS table_name,
           [summary_date::TEXT, profile_id::TEXT, game_name] AS key,
           [free_bet_qty, total_bet_qty, total_bet_amt, total_payout, withheld_tax_amt,
            cancelled_bet_amt, ggr]::DECIMAL(28, 2)[] AS figures,
           NULL::TEXT AS other
    FROM casino_kpi
    UNION ALL
    SELECT 'sports_kpi', [summary_date::TEXT, profile_id::TEXT],
           [total_bet_qty, total_to, free_to, cancelled_to, total_payout, withheld_tax, cash_to,
            cash_payout, total_bonus_to, bonus_payout, ggr], NULL
    FROM sports_kpi
    UNION ALL
    SELECT 'cashier', [summary_date::TEXT, profile_id::TEXT, payment_method],
           [deposit_amt, withdrawal_amt], NULL
    FROM cashier
    UNION ALL SELECT 'bet', [bet_id::TEXT], [], created::TEXT FROM bet
    UNION ALL SELECT 'bet_slip', [bet_id::TEXT], [total_games], NULL FROM bet_slip
    UNION ALL SELECT 'player_dim', [profile_id::TEXT], [], registration_date::TEXT FROM player_dim
    UNION ALL SELECT 'player_profile', [profile_id::TEXT], [], msisdn FROM player_profile
), keys AS (
    SELECT table_name,
           list_count(key) = len(key) AS is_complete,
           count(*) AS row_cnt,
           count(DISTINCT (figures, other)) AS variants,
           count(*) FILTER (list_min(figures) < 0) AS negatives
    FROM all_rows
    GROUP BY table_name, key
    UNION ALL
    SELECT unnest(['casino_kpi', 'sports_kpi', 'cashier', 'bet', 'bet_slip', 'player_dim',
                   'player_profile']), true, 0, 0, 0
)
SELECT table_name,
       sum(row_cnt)::BIGINT AS row_cnt,
       sum(if(is_complete, 0, row_cnt))::BIGINT AS null_key_cnt,
       sum(row_cnt - variants)::BIGINT AS repeated_row_cnt,
       count(*) FILTER (is_complete AND row_cnt > 1) AS repeated_key_cnt,
       max(row_cnt) FILTER (is_complete) AS max_key_rows,
       sum(negatives)::BIGINT AS negative_row_cnt
FROM keys
GROUP BY table_name
