WITH reports AS (
    SELECT unnest(['onlineCasinoGames', 'onlineFixedOddsBetting']) AS folder,
           range::DATE AS report_date
    FROM range(DATE '2023-12-01', DATE '2024-03-01', INTERVAL 1 DAY)
), directories AS (
    SELECT *, 'Reports/' || folder || strftime(report_date, '/%Y/%m_%B/%Y%m%d/') AS directory
    FROM reports
), files AS (
    SELECT path, regexp_replace(path, '[^/]*$', '') AS directory
    FROM report_archive
    WHERE regexp_matches(path, 'xml[^/]*$')
), serials AS (
    SELECT folder,
           report_date,
           count(path) AS xml_file_cnt,
           printf('%03d', xml_file_cnt + 1) AS next_serial,
           directory || 'RRI_gameSummary_' || next_serial || strftime(report_date, '_%Y%m%d')
               AS stem
    FROM directories LEFT JOIN files USING (directory)
    GROUP BY folder, report_date, directory
)
SELECT * EXCLUDE (stem),
       stem || '.xml' AS xml_path,
       stem || '.zip' AS zip_path,
       stem || '.xml' IN (SELECT path FROM report_archive) AS taken
FROM serials
