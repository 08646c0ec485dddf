WITH played AS (
    SELECT summary_date::VARCHAR AS period, game_name, profile_id FROM casino_kpi
    UNION SELECT 'all', game_name, profile_id FROM casino_kpi
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY period, profile_id) AS game_cnt
    FROM played
    WHERE period IS NOT NULL AND profile_id IS NOT NULL
)
SELECT period, game_name,
       count(*) AS player_cnt,
       count(*) FILTER (game_cnt > 1) AS shared_player_cnt,
       shared_player_cnt / player_cnt AS shared_ratio
FROM counted
GROUP BY period, game_name
