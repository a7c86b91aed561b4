-- Clean satisfaction surveys: repaired dates, quarter labels, merged question 1.
SELECT row_id, form, client_system_id, provider_id, date,
    CASE WHEN date IS NOT NULL THEN 'Q' || quarter(date) || ' ' || year(date) END AS quarter_label,
    coalesce(x1_overall_satisfied_score, x1_satisfied_with_services_score, x1_services_helped_score) AS q1_score,
    CAST((coalesce(coalesce(x1_overall_satisfied_score, x1_satisfied_with_services_score, x1_services_helped_score), 0) > 0)::INT
       + (coalesce(x2_score, 0) > 0)::INT + (coalesce(x3_score, 0) > 0)::INT + (coalesce(x4_score, 0) > 0)::INT
       + (coalesce(x5_score, 0) > 0)::INT + (coalesce(x6_score, 0) > 0)::INT + (coalesce(x7_score, 0) > 0)::INT
       + (coalesce(x8_score, 0) > 0)::INT AS INTEGER) AS answered_items,
    CAST(coalesce((coalesce(x1_overall_satisfied_score, x1_satisfied_with_services_score, x1_services_helped_score) IN (4, 5))::INT, 0)
       + coalesce((x2_score IN (4, 5))::INT, 0) + coalesce((x3_score IN (4, 5))::INT, 0) + coalesce((x4_score IN (4, 5))::INT, 0)
       + coalesce((x5_score IN (4, 5))::INT, 0) + coalesce((x6_score IN (4, 5))::INT, 0) + coalesce((x7_score IN (4, 5))::INT, 0)
       + coalesce((x8_score IN (4, 5))::INT, 0) AS INTEGER) AS satisfied_items,
    preferred_language_response
FROM (
    SELECT *, TRY_CAST(regexp_replace(date_completed, '^(00|29)', '20') AS DATE) AS date
    FROM satisfaction_surveys
    WHERE client_system_id IS NOT NULL AND provider_id IS NOT NULL
      AND NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
)
