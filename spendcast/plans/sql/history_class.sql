-- with: _spend
SELECT csp, bu_id, month_count, month_count >= 6 AS is_long_history FROM bounds
