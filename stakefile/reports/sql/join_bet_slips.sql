SELECT created::DATE AS report_date,
       bet_id,
       count(*) AS bet_row_cnt,
       (SELECT nullif(count(*), 0) FROM bet_slip WHERE bet_id = bet.bet_id) AS slip_cnt,
       (SELECT sum(total_games)::BIGINT FROM bet_slip WHERE bet_id = bet.bet_id) AS total_games
FROM bet
WHERE created IS NOT NULL
GROUP BY report_date, bet_id
