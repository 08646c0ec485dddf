WITH accounts AS (
    SELECT profile_id, payment_method, min(summary_date) AS first_date
    FROM cashier
    WHERE profile_id IS NOT NULL AND payment_method IS NOT NULL
    GROUP BY ALL
), players AS (
    SELECT profile_id,
           string_agg(payment_method, ', ' ORDER BY first_date NULLS LAST, payment_method)
               AS all_methods,
           count(*) AS method_cnt
    FROM accounts
    GROUP BY profile_id
)
SELECT * FROM accounts JOIN players USING (profile_id)
