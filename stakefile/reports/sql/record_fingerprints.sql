WITH records AS (
    SELECT *,
           [summary_date::TEXT, profile_id::TEXT, game_name, free_bet_qty::TEXT,
            total_bet_qty::TEXT, total_bet_amt::TEXT, total_payout::TEXT, withheld_tax_amt::TEXT,
            cancelled_bet_amt::TEXT, ggr::TEXT] AS fields
    FROM casino_kpi
)
SELECT sha256(array_to_string([coalesce(length(f) || ':' || f, '~') FOR f IN fields], ''))
           AS fingerprint,
       summary_date,
       profile_id,
       game_name,
       count(*) AS row_cnt,
       min(loaded_at) AS first_loaded_at
FROM records
GROUP BY fingerprint, summary_date, profile_id, game_name
