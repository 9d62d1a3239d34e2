-- with: _spend
SELECT csp, bu_id, month_count FROM bounds
