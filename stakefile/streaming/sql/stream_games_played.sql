SELECT created::DATE AS report_date,
       count(*) AS pair_cnt,
       sum(total_games)::BIGINT AS games_played_cnt
FROM bet JOIN bet_slip USING (bet_id)
WHERE created IS NOT NULL
  AND bet_slip.loaded_at BETWEEN bet.loaded_at - INTERVAL 168 HOURS
                             AND bet.loaded_at + INTERVAL 168 HOURS
GROUP BY ALL
