-- with: _spend
SELECT l.line_id, l.business_unit_id, f.root AS root_bu_id, l.month, l.cost
FROM lines l JOIN families f ON list_contains(f.members, l.business_unit_id)
