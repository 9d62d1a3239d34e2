-- with: _clean_lines
, placed AS (
    SELECT l.*, l.business_unit_id IN (SELECT bu_id FROM bu_hierarchy)
        AND NOT EXISTS (SELECT 1 FROM business_units u WHERE u.fo_business_unit_id = l.business_unit_id AND u.is_unallocated_bu) AS has_unit
    FROM clean_lines l
), votes AS (
    SELECT csp, account_id, business_unit_id, count(*) AS n, sum(count(*)) OVER (PARTITION BY csp, account_id) AS all_lines,
        row_number() OVER (PARTITION BY csp, account_id ORDER BY count(*) DESC, business_unit_id) AS place
    FROM placed WHERE has_unit GROUP BY csp, account_id, business_unit_id
)
SELECT p.line_id, p.csp, p.account_id, p.business_unit_id, p.month, p.cost, v.business_unit_id AS suggested_bu_id,
    coalesce(v.n, 0) AS evidence_lines, v.n::DOUBLE / v.all_lines::DOUBLE AS confidence
FROM placed p LEFT JOIN votes v ON v.csp = p.csp AND v.account_id = p.account_id AND v.place = 1
WHERE p.has_unit IS NOT TRUE
