-- with: _spend
SELECT csp, bu_id, q1, q3, lower, upper FROM routed WHERE holt_route
