WITH weeks AS (
    SELECT profile_id,
           summary_date AS window_end,
           (sum(deposit_amt) OVER week)::DECIMAL(28, 2) AS peak_deposit_amt,
           count(DISTINCT summary_date) OVER week AS deposit_day_cnt,
           count(DISTINCT payment_method) OVER week AS method_cnt,
           (sum(deposit_amt) OVER (PARTITION BY profile_id))::DECIMAL(28, 2) AS total_deposit_amt
    FROM cashier
    WHERE profile_id IS NOT NULL AND summary_date IS NOT NULL AND deposit_amt IS NOT NULL
    WINDOW week AS (PARTITION BY profile_id ORDER BY summary_date RANGE INTERVAL 6 DAYS PRECEDING)
)
SELECT *
FROM weeks
QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY peak_deposit_amt DESC, window_end) = 1
