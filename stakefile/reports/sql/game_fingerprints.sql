WITH lines AS (
    SELECT game_name,
           summary_date,
           concat_ws('|', summary_date, coalesce(sum(total_bet_amt)::TEXT, '~'),
                     coalesce(sum(total_payout)::TEXT, '~')) AS line
    FROM casino_kpi
    WHERE game_name IS NOT NULL AND summary_date IS NOT NULL
    GROUP BY game_name, summary_date
)
SELECT game_name,
       row_number() OVER (ORDER BY game_name) AS game_no,
       min(summary_date) AS first_date,
       count(*) AS day_cnt,
       sha256(game_name || ', ' || string_agg(line, ', ' ORDER BY summary_date)) AS fingerprint
FROM lines
GROUP BY game_name
