-- with: _spend
SELECT csp, bu_id, month_count, max_spent = 0 AS all_zero FROM routed
