-- How many client IDs show each pattern of presence across four sources.
WITH ids AS (
    SELECT client_system_id, 1 AS src FROM client_profiles WHERE client_system_id IS NOT NULL
    UNION ALL SELECT client_system_id, 2 FROM episodes WHERE client_system_id IS NOT NULL
    UNION ALL SELECT client_system_id, 3 FROM satisfaction_surveys WHERE client_system_id IS NOT NULL
    UNION ALL SELECT client_system_id, 4 FROM symptom_forms WHERE client_system_id IS NOT NULL
), per_client AS (
    SELECT client_system_id,
        bool_or(src = 1) AS in_profiles, bool_or(src = 2) AS in_episodes,
        bool_or(src = 3) AS in_surveys, bool_or(src = 4) AS in_forms
    FROM ids GROUP BY 1
)
SELECT in_profiles, in_episodes, in_surveys, in_forms, count(*) AS n_clients
FROM per_client GROUP BY ALL
