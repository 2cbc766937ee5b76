-- The winning version of each profile.
SELECT * EXCLUDE (update_id)
FROM (SELECT * FROM user_profiles UNION ALL BY NAME SELECT * FROM user_profile_updates)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_updated DESC NULLS LAST, update_id DESC NULLS LAST) = 1
