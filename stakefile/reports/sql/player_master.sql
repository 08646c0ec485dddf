WITH dates AS (
    SELECT profile_id,
           first(registration_date ORDER BY loaded_at, registration_date)
               FILTER (registration_date IS NOT NULL) AS registration_date,
           count(*) AS row_cnt
    FROM player_dim
    GROUP BY profile_id
), phones AS (
    SELECT profile_id,
           first(msisdn ORDER BY loaded_at, msisdn) FILTER (msisdn IS NOT NULL) AS msisdn,
           count(*) AS row_cnt
    FROM player_profile
    GROUP BY profile_id
)
SELECT profile_id,
       registration_date,
       msisdn,
       coalesce(dates.row_cnt, 0) AS dim_row_cnt,
       coalesce(phones.row_cnt, 0) AS profile_row_cnt
FROM dates FULL JOIN phones USING (profile_id)
WHERE profile_id IS NOT NULL
