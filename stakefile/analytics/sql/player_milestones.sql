WITH registrations AS (
    SELECT profile_id, min(registration_date)::DATE AS registration_day FROM player_dim GROUP BY ALL
), deposits AS (
    SELECT profile_id,
           min(summary_date) FILTER (deposit_amt > 0) AS first_deposit_date,
           max(summary_date) FILTER (deposit_amt > 0) AS last_deposit_date
    FROM cashier
    GROUP BY ALL
), play AS (
    SELECT profile_id,
           min(summary_date) AS first_play_date,
           max(summary_date) AS last_play_date,
           count(DISTINCT summary_date) AS days
    FROM (FROM casino_kpi UNION ALL BY NAME FROM sports_kpi)
    GROUP BY ALL
)
SELECT * EXCLUDE (days),
       coalesce(days, 0) AS play_day_cnt,
       (first_deposit_date - registration_day)::INTEGER AS days_to_first_deposit,
       play_day_cnt > 0 AND (registration_day IS NULL OR registration_day > first_play_date)
           AS played_unregistered
FROM registrations FULL JOIN deposits USING (profile_id) FULL JOIN play USING (profile_id)
WHERE profile_id IS NOT NULL
