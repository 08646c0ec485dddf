WITH RECURSIVE holdings AS (
    SELECT DISTINCT profile_id, ltrim(regexp_replace(msisdn, '[^0-9]', '', 'g'), '0') AS number
    FROM player_profile
    WHERE profile_id IS NOT NULL AND length(number) >= 9 AND number NOT LIKE '%000000000'
), reached (profile_id, other_id) AS (
    SELECT profile_id, profile_id FROM player_profile WHERE profile_id IS NOT NULL
    UNION
    SELECT reached.profile_id, sharer.profile_id
    FROM reached
    JOIN holdings AS held ON held.profile_id = other_id
    JOIN holdings AS sharer USING (number)
)
SELECT reached.profile_id,
       min(other_id) AS group_id,
       count(DISTINCT other_id) AS group_size,
       count(DISTINCT number) AS number_cnt
FROM reached LEFT JOIN holdings ON holdings.profile_id = other_id
GROUP BY ALL
