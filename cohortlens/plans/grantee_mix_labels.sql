-- Each funding round labelled by its mix of EBP and CDEP grants.
WITH g AS (
    SELECT CASE WHEN regexp_full_match(trim(regexp_replace(funding_round, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '(Round |R ?)?\d+') THEN 'Round ' || regexp_extract(trim(regexp_replace(funding_round, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '(\d+)$', 1) END AS round_label,
        CASE WHEN upper(trim(ebp_vs_cdep)) IN ('EBP', 'CDEP') THEN upper(trim(ebp_vs_cdep)) END AS ebp_group
    FROM grantees WHERE ebp_type <> '999'
), s AS (
    SELECT round_label, count(*) AS n,
        count(*) FILTER (WHERE ebp_group = 'EBP') / count(*) AS share_ebp,
        count(*) FILTER (WHERE ebp_group = 'CDEP') / count(*) AS share_cdep
    FROM g GROUP BY 1
)
SELECT round_label, n, share_ebp, share_cdep,
    CASE WHEN share_ebp >= 0.75 THEN 'Mostly EBP' WHEN share_cdep >= 0.75 THEN 'Mostly CDEP' ELSE 'Mixed' END AS label
FROM s
