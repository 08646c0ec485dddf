WITH players AS (
    SELECT profile_id,
           date_trunc('month', min(registration_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM player_dim
    WHERE profile_id IS NOT NULL AND registration_date IS NOT NULL
    GROUP BY profile_id
), play AS (
    SELECT profile_id, date_trunc('month', summary_date)::DATE AS play_month, ggr
    FROM (FROM casino_kpi UNION ALL BY NAME FROM sports_kpi)
)
SELECT cohort_month,
       play_month,
       date_diff('month', cohort_month, play_month)::INTEGER AS month_no,
       cohort_size,
       count(DISTINCT profile_id) AS active_cnt,
       active_cnt / cohort_size AS active_share,
       coalesce(sum(ggr), 0)::DECIMAL(28, 2) AS revenue_amt
FROM players JOIN play USING (profile_id)
WHERE play_month >= cohort_month
GROUP BY cohort_month, play_month, cohort_size
