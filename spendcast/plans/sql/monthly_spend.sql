-- with: _spend
SELECT csp, bu_id, business_unit_name, month, monthly_spent FROM monthly
