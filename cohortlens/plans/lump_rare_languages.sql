-- Preferred languages in 60 or fewer clean rows grouped as Other; non-answers null.
WITH real_cp AS (
    SELECT * FROM client_profiles
    WHERE client_system_id IS NOT NULL AND provider_id IS NOT NULL
      AND NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
), clean AS (
    SELECT trim(regexp_replace(preferred_language, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS preferred_language FROM real_cp
    WHERE client_system_id IN (SELECT client_system_id FROM real_cp GROUP BY 1 HAVING count(*) = 1)
)
SELECT preferred_language, count(*) AS n_rows,
    CASE WHEN preferred_language IN ('Don''t Know', 'Prefer Not To Answer')
           OR (starts_with(preferred_language, 'No ') AND ends_with(preferred_language, ' Selected')) THEN NULL
         WHEN count(*) > 60 THEN preferred_language ELSE 'Other' END AS language_group
FROM clean WHERE preferred_language IS NOT NULL GROUP BY 1
