WITH days AS (
    SELECT DATE '2024-01-09' + range::INTEGER AS report_date FROM range(7)
), ledger_on_each_day AS (
    SELECT unnest((SELECT list(report_date) FROM days)) AS report_date, * FROM cashier
), records (folder, report_date, amount) AS (
    SELECT 'onlineCasinoGames', summary_date, sum(total_bet_amt)
    FROM casino_kpi
    GROUP BY summary_date, game_name
    UNION ALL
    SELECT 'onlineFixedOddsBetting', summary_date, sum(total_to) FROM sports_kpi GROUP BY ALL
    UNION ALL
    SELECT 'playerActivity', report_date,
           sum(coalesce(deposit_amt, 0)::DECIMAL(28, 2) - coalesce(withdrawal_amt, 0))
               FILTER (summary_date <= report_date)
    FROM ledger_on_each_day
    GROUP BY report_date, profile_id, payment_method
    UNION ALL
    SELECT 'playerRegistration', registration_date::DATE, 0
    FROM player_dim LEFT JOIN player_profile USING (profile_id)
), reports AS (
    SELECT report_date,
           unnest(['onlineCasinoGames', 'onlineFixedOddsBetting', 'playerActivity',
                   'playerRegistration']) AS folder
    FROM days
)
SELECT folder,
       report_date,
       if(folder LIKE 'online%', 'RRI_gameSummary_001', folder)
           || strftime(report_date, '_%Y%m%d.zip') AS package_name,
       count(records.folder) AS record_cnt,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS control_amt
FROM reports LEFT JOIN records USING (folder, report_date)
GROUP BY folder, report_date
