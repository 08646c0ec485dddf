WITH kpis AS (
    SELECT summary_date AS report_date, coalesce(sum(total_bet_qty), 0)::BIGINT AS reported
    FROM sports_kpi
    GROUP BY ALL
), bets AS (
    SELECT created::DATE AS report_date,
           count(*) AS row_cnt,
           count(DISTINCT bet_id) AS stored,
           count(DISTINCT bet_id) FILTER (has_slip IS NULL) AS slipless
    FROM bet LEFT JOIN (SELECT DISTINCT bet_id, true AS has_slip FROM bet_slip) USING (bet_id)
    GROUP BY ALL
)
SELECT report_date,
       coalesce(reported, 0) AS kpi_bet_cnt,
       coalesce(row_cnt, 0) AS bet_row_cnt,
       coalesce(stored, 0) AS bet_cnt,
       coalesce(slipless, 0) AS slipless_bet_cnt,
       kpi_bet_cnt - bet_cnt AS difference_cnt,
       CASE WHEN reported IS NULL THEN 'no_kpis'
            WHEN row_cnt IS NULL THEN 'no_bets'
            WHEN difference_cnt = 0 THEN 'equal'
            ELSE 'differs' END AS status
FROM kpis FULL JOIN bets USING (report_date)
WHERE report_date IS NOT NULL
