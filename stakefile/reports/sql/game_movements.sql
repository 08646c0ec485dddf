WITH totals AS (
    SELECT summary_date, 'RRI_casinoGame' AS game_category, game_name,
           [sum(total_bet_amt), sum(total_payout)] AS amounts
    FROM casino_kpi
    GROUP BY summary_date, game_name
    UNION ALL
    SELECT summary_date, 'RRI_fixedOdds', NULL,
           [sum(cash_to), sum(cash_payout), sum(total_bonus_to), sum(bonus_payout),
            sum(cancelled_to)]
    FROM sports_kpi
    GROUP BY summary_date
), numbered AS (
    SELECT *, generate_subscripts(amounts, 1)::INTEGER AS movement_no FROM totals
)
SELECT summary_date AS report_date,
       game_category,
       game_name,
       movement_no,
       'RRI_online' AS trans_class,
       CASE WHEN movement_no IN (1, 3) THEN 'RRI_wager'
            WHEN movement_no IN (2, 4) THEN 'RRI_baseGameWin'
            ELSE 'RRI_refund' END AS trans_type,
       if(movement_no IN (3, 4), 'RRI_bonusMoney', 'RRI_realMoney') AS funds_type,
       amounts[movement_no]::DECIMAL(28, 2) AS trans_amt,
       'UGX' AS currency_code
FROM numbered
WHERE summary_date IS NOT NULL
