-- with: _spend
SELECT csp, bu_id, max(month) AS last_month, arg_max(spent, position) AS last_value
FROM winsorized GROUP BY csp, bu_id
