SELECT registration_date::DATE AS report_date,
       profile_id AS player_id,
       registration_date AS trans_date_time,
       msisdn AS phone_number,
       msisdn[1:3] AS phone_country
FROM player_dim LEFT JOIN player_profile USING (profile_id)
WHERE registration_date IS NOT NULL
