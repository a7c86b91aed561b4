-- Export provider names corrected through the grantee master: by provider ID digits when the
-- master gives one name, else by funding round when that leaves one name, else unchanged.
WITH clean_ep AS (
    SELECT row_id, client_system_id, provider_id, provider_system_id, intervention_name,
        CASE WHEN regexp_full_match(trim(regexp_replace(funding_round, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '(Round |R ?)?[1-5]') THEN right(trim(regexp_replace(funding_round, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 1) END AS funding_round,
        TRY_CAST(intervention_start AS DATE) AS intervention_start,
        TRY_CAST(intervention_end AS DATE) AS intervention_end,
        nullif(trim(regexp_replace(
            CASE WHEN contains(trim(regexp_replace(pre_measure_s, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 'Initial') THEN replace(trim(regexp_replace(pre_measure_s, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), 'Initial', '')
                 ELSE regexp_replace(trim(regexp_replace(pre_measure_s, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '(?i)follow up (\d+)', '') END,
            ' +', ' ', 'g')), '') AS pre_instrument,
        pre_score, post_score, positive_outcomes, reason_for_discharge
    FROM episodes
    WHERE client_system_id IS NOT NULL AND provider_id IS NOT NULL
      AND NOT contains(client_system_id, 'DEMO') AND NOT contains(provider_id, 'DEMO')
), ep AS (
    SELECT e.row_id, x.provider, e.funding_round,
        nullif(regexp_replace(e.provider_id, '[^0-9]', '', 'g'), '') AS digits
    FROM clean_ep e JOIN episodes x USING (row_id)
), g AS (
    SELECT nullif(regexp_replace(provider_id, '[^0-9]', '', 'g'), '') AS digits,
        CASE WHEN regexp_full_match(trim(regexp_replace(funding_round, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '(Round |R ?)?\d+') THEN regexp_extract(trim(regexp_replace(funding_round, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '(\d+)$', 1) END AS round,
        trim(regexp_replace(provider_name, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS master_name
    FROM grantees
), pairs AS (
    SELECT DISTINCT ep.provider, ep.digits, ep.funding_round, g.round, g.master_name
    FROM (SELECT DISTINCT provider, digits, funding_round FROM ep) ep
    JOIN g ON ep.digits = g.digits
    WHERE g.digits IS NOT NULL
), by_name AS (
    SELECT provider, digits, count(DISTINCT master_name) AS k, min(master_name) AS name_only FROM pairs GROUP BY 1, 2
), by_round AS (
    SELECT provider, digits, funding_round, count(DISTINCT master_name) AS kr, min(master_name) AS name_round
    FROM pairs WHERE funding_round = round GROUP BY 1, 2, 3
)
SELECT ep.row_id, ep.provider, ep.funding_round,
    CASE WHEN n.k = 1 THEN n.name_only WHEN r.kr = 1 THEN r.name_round ELSE ep.provider END AS corrected_provider,
    CASE WHEN n.k = 1 THEN 'unambiguous' WHEN r.kr = 1 THEN 'by_round' ELSE 'unchanged' END AS method
FROM ep
LEFT JOIN by_name n ON ep.provider = n.provider AND ep.digits = n.digits
LEFT JOIN by_round r ON ep.provider = r.provider AND ep.digits = r.digits AND ep.funding_round = r.funding_round
