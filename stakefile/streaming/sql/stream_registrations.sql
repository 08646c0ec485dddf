WITH seen AS (
    SELECT profile_id AS player_id, registration_date AS trans_date_time, min(loaded_at) AS seen_at
    FROM player_dim
    WHERE profile_id IS NOT NULL AND registration_date IS NOT NULL
    GROUP BY ALL
)
SELECT seen.*, msisdn AS phone_number, msisdn[1:3] AS phone_country
FROM seen LEFT JOIN player_profile ON profile_id = player_id AND loaded_at <= seen_at
QUALIFY 1 = row_number() OVER (
    PARTITION BY player_id, trans_date_time ORDER BY loaded_at DESC, msisdn DESC NULLS LAST
)
