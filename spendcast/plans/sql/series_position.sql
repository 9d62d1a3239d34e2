-- with: _spend
SELECT csp, bu_id, month, position, spent AS monthly_spent FROM filled
