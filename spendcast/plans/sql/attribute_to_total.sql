-- with: _spend
SELECT l.line_id, o.id AS all_bu_id, o.name AS business_unit_name, l.month, l.cost
FROM lines l JOIN series_owners o ON o.members IS NULL
