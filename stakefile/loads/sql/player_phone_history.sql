WITH loads AS (
    SELECT profile_id, loaded_at, max(msisdn) AS msisdn
    FROM player_profile
    WHERE profile_id IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT *
    FROM loads
    WINDOW player AS (PARTITION BY profile_id ORDER BY loaded_at)
    QUALIFY row_number() OVER player = 1 OR msisdn IS DISTINCT FROM lag(msisdn) OVER player
)
SELECT profile_id,
       row_number() OVER player AS version_no,
       msisdn,
       loaded_at AS valid_from,
       lead(loaded_at) OVER player AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW player AS (PARTITION BY profile_id ORDER BY loaded_at)
