SELECT date_trunc('hour', created) AS window_start,
       date_trunc('hour', created) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT (bet_id, created)) AS bet_cnt,
       min(created) AS first_created,
       max(created) AS last_created
FROM bet
WHERE bet_id IS NOT NULL AND created IS NOT NULL
GROUP BY ALL
