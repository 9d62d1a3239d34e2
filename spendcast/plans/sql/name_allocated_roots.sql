-- with: _spend
SELECT l.line_id, l.business_unit_id, o.id AS root_bu_id, o.name AS business_unit_name, l.month, l.cost
FROM lines l JOIN series_owners o ON list_contains(o.members, l.business_unit_id)
