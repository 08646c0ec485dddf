SELECT *,
       CASE WHEN summary_date IS NULL OR profile_id IS NULL THEN 'missing_key'
            WHEN deposit_amt IS NULL AND withdrawal_amt IS NULL THEN 'no_amount'
            WHEN row_number() OVER copies > 1 THEN 'duplicate'
            ELSE 'accepted' END AS status
FROM cashier
WINDOW copies AS (
    PARTITION BY summary_date, profile_id, payment_method, deposit_amt, withdrawal_amt
    ORDER BY loaded_at
)
