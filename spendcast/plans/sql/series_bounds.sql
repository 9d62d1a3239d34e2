-- with: _spend
SELECT csp, bu_id, business_unit_name, first_month, last_month, n FROM bounds
