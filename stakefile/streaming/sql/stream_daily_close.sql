WITH marked AS (
    SELECT *, loaded_at <= (summary_date + 1) + TIME '02:00:00' AS on_time
    FROM sports_kpi
    WHERE summary_date IS NOT NULL
)
SELECT summary_date AS report_date,
       count(DISTINCT profile_id) FILTER (on_time) AS player_cnt,
       coalesce(sum(total_to) FILTER (on_time), 0)::DECIMAL(28, 2) AS stake_amt,
       coalesce(sum(ggr) FILTER (on_time), 0)::DECIMAL(28, 2) AS revenue_amt,
       count(*) FILTER (NOT on_time) AS late_row_cnt,
       coalesce(sum(total_to) FILTER (NOT on_time), 0)::DECIMAL(28, 2) AS late_stake_amt
FROM marked
GROUP BY summary_date
