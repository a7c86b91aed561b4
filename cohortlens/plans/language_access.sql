-- Share of surveys served in the preferred language, by quarter, year and overall.
WITH clean_sat AS (
    SELECT row_id, form, client_system_id, provider_id, date,
        CASE WHEN date IS NOT NULL THEN 'Q' || quarter(date) || ' ' || year(date) END AS quarter_label,
        coalesce(x1_overall_satisfied_score, x1_satisfied_with_services_score, x1_services_helped_score) AS q1_score,
        (coalesce(coalesce(x1_overall_satisfied_score, x1_satisfied_with_services_score, x1_services_helped_score), 0) > 0)::INT
          + (coalesce(x2_score, 0) > 0)::INT + (coalesce(x3_score, 0) > 0)::INT + (coalesce(x4_score, 0) > 0)::INT
          + (coalesce(x5_score, 0) > 0)::INT + (coalesce(x6_score, 0) > 0)::INT + (coalesce(x7_score, 0) > 0)::INT
          + (coalesce(x8_score, 0) > 0)::INT AS answered_items,
        coalesce((coalesce(x1_overall_satisfied_score, x1_satisfied_with_services_score, x1_services_helped_score) IN (4, 5))::INT, 0)
          + coalesce((x2_score IN (4, 5))::INT, 0) + coalesce((x3_score IN (4, 5))::INT, 0) + coalesce((x4_score IN (4, 5))::INT, 0)
          + coalesce((x5_score IN (4, 5))::INT, 0) + coalesce((x6_score IN (4, 5))::INT, 0) + coalesce((x7_score IN (4, 5))::INT, 0)
          + coalesce((x8_score IN (4, 5))::INT, 0) AS satisfied_items,
        preferred_language_response
    FROM (
        SELECT *, TRY_CAST(regexp_replace(date_completed, '^(00|29)', '20') AS DATE) AS date
        FROM satisfaction_surveys
        WHERE client_system_id IS NOT NULL AND provider_id IS NOT NULL
          AND NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
    )
), answered AS (
    SELECT quarter_label, CAST(year(date) AS VARCHAR) AS year_label,
        lower(trim(regexp_replace(preferred_language_response, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) = 'yes' AS yes
    FROM clean_sat WHERE lower(trim(regexp_replace(preferred_language_response, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) IN ('yes', 'no')
), long AS (
    SELECT 'quarter' AS period_type, quarter_label AS period, yes FROM answered
    UNION ALL SELECT 'year', year_label, yes FROM answered
    UNION ALL SELECT 'overall', NULL, yes FROM answered
)
SELECT period_type, period, count(*) AS n, count(*) FILTER (WHERE yes) AS n_yes,
       100.0 * count(*) FILTER (WHERE yes) / count(*) AS pct_yes
FROM long GROUP BY 1, 2
