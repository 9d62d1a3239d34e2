-- with: _spend
SELECT csp, bu_id, business_unit_name, month, spent AS monthly_spent FROM filled
