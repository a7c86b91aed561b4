-- Standardised grantee master with county regions.
WITH g AS (
    SELECT *,
        trim(regexp_replace(funding_round, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS round_text,
        trim(regexp_replace(region, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS region_text,
        nullif(regexp_replace(trim(regexp_replace(primary_county, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ' County$', ''), '') AS county_name
    FROM grantees
)
SELECT g.grant_id, g.provider_name, g.provider_id,
    CASE WHEN regexp_full_match(round_text, '(Round |R ?)?\d+') THEN 'Round ' || regexp_extract(round_text, '(\d+)$', 1) END AS round_label,
    CASE WHEN regexp_full_match(region_text, '\d+(\.0+)?') THEN CAST(CAST(region_text AS DOUBLE) AS INTEGER) END AS region,
    county_name AS county,
    c.region AS county_region,
    CASE WHEN upper(trim(ebp_vs_cdep)) IN ('EBP', 'CDEP') THEN upper(trim(ebp_vs_cdep)) END AS ebp_group,
    ebp_type = '999' AS excluded,
    num_clients
FROM g LEFT JOIN county_regions c ON g.county_name = c.county
