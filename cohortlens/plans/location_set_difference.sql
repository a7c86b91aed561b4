-- Per provider, location names only in the rosters or only in the discharge export.
WITH rows AS (
    SELECT DISTINCT roster_file, row_number, cells FROM location_rosters
), hdr AS (
    SELECT roster_file, min(row_number) AS header_row,
        arg_min(list_transform(cells, lambda x: lower(trim(regexp_replace(x, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))), row_number) AS header
    FROM rows
    WHERE list_bool_or(list_transform(cells, lambda x: coalesce(lower(trim(regexp_replace(x, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) = 'location name', false)))
    GROUP BY 1
), located AS (
    SELECT r.roster_file, r.row_number,
        CASE WHEN trim(regexp_replace(r.cells[list_position(h.header, 'provider id')], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) <> '' THEN r.cells[list_position(h.header, 'provider id')] END AS pid_cell,
        CASE WHEN trim(regexp_replace(r.cells[list_position(h.header, 'location name')], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) <> '' THEN r.cells[list_position(h.header, 'location name')] END AS location_name,
        CASE WHEN trim(regexp_replace(r.cells[list_position(h.header, 'phone')], '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) <> '' THEN r.cells[list_position(h.header, 'phone')] END AS phone
    FROM rows r JOIN hdr h ON r.roster_file = h.roster_file AND r.row_number > h.header_row
), filled AS (
    SELECT *, last_value(pid_cell IGNORE NULLS) OVER (PARTITION BY roster_file ORDER BY row_number
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pid_raw
    FROM located
), locations AS (
    SELECT roster_file, row_number, CASE WHEN pid_raw IS NULL OR length(regexp_replace(pid_raw, '[^0-9]', '', 'g')) = 0 THEN NULL WHEN length(regexp_replace(pid_raw, '[^0-9]', '', 'g')) <= 3 THEN regexp_replace(pid_raw, '[^0-9]', '', 'g') WHEN length(regexp_replace(pid_raw, '[^0-9]', '', 'g')) <= 5 THEN left(regexp_replace(pid_raw, '[^0-9]', '', 'g'), 3) || '-' || substr(regexp_replace(pid_raw, '[^0-9]', '', 'g'), 4) ELSE left(regexp_replace(pid_raw, '[^0-9]', '', 'g'), 3) || '-' || substr(regexp_replace(pid_raw, '[^0-9]', '', 'g'), 4, 2) || '-' || substr(regexp_replace(pid_raw, '[^0-9]', '', 'g'), 6) END AS provider_id, location_name, phone
    FROM filled WHERE location_name IS NOT NULL
), clean_ep AS (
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
), names AS (
    SELECT provider_id, lower(trim(regexp_replace(location_name, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS name, true AS r, false AS e FROM locations
    UNION ALL
    SELECT CASE WHEN c.provider_id IS NULL OR length(regexp_replace(c.provider_id, '[^0-9]', '', 'g')) = 0 THEN NULL WHEN length(regexp_replace(c.provider_id, '[^0-9]', '', 'g')) <= 3 THEN regexp_replace(c.provider_id, '[^0-9]', '', 'g') WHEN length(regexp_replace(c.provider_id, '[^0-9]', '', 'g')) <= 5 THEN left(regexp_replace(c.provider_id, '[^0-9]', '', 'g'), 3) || '-' || substr(regexp_replace(c.provider_id, '[^0-9]', '', 'g'), 4) ELSE left(regexp_replace(c.provider_id, '[^0-9]', '', 'g'), 3) || '-' || substr(regexp_replace(c.provider_id, '[^0-9]', '', 'g'), 4, 2) || '-' || substr(regexp_replace(c.provider_id, '[^0-9]', '', 'g'), 6) END, lower(trim(regexp_replace(x.location, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))), false, true
    FROM clean_ep c JOIN episodes x USING (row_id)
), per_name AS (
    SELECT provider_id, name, bool_or(r) AS r, bool_or(e) AS e FROM names
    WHERE name IS NOT NULL AND name <> '' GROUP BY 1, 2
), sets AS (
    SELECT provider_id,
        list_sort(list(name) FILTER (WHERE r AND NOT e)) AS only_r,
        list_sort(list(name) FILTER (WHERE e AND NOT r)) AS only_e
    FROM per_name GROUP BY 1
)
SELECT provider_id, CAST(coalesce(len(only_r), 0) AS INTEGER) AS n_only_roster,
    CAST(coalesce(len(only_e), 0) AS INTEGER) AS n_only_export,
    coalesce(array_to_string(only_r, '; '), '') AS only_roster,
    coalesce(array_to_string(only_e, '; '), '') AS only_export
FROM sets
