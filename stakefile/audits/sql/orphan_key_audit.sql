WITH orphans (source_table, target_table, key_value, loaded_at) AS (
    SELECT 'casino_kpi', 'player_dim', profile_id, loaded_at
    FROM casino_kpi ANTI JOIN player_dim USING (profile_id)
    UNION ALL
    SELECT 'sports_kpi', 'player_dim', profile_id, loaded_at
    FROM sports_kpi ANTI JOIN player_dim USING (profile_id)
    UNION ALL
    SELECT 'cashier', 'player_dim', profile_id, loaded_at
    FROM cashier ANTI JOIN player_dim USING (profile_id)
    UNION ALL
    SELECT 'player_dim', 'player_profile', profile_id, loaded_at
    FROM player_dim ANTI JOIN player_profile USING (profile_id)
    UNION ALL
    SELECT 'bet_slip', 'bet', bet_id, loaded_at FROM bet_slip ANTI JOIN bet USING (bet_id)
    UNION ALL
    SELECT 'bet', 'bet_slip', bet_id, loaded_at FROM bet ANTI JOIN bet_slip USING (bet_id)
)
SELECT source_table, target_table, key_value, count(*) AS row_cnt, min(loaded_at) AS first_loaded_at
FROM orphans
WHERE key_value IS NOT NULL
GROUP BY ALL
