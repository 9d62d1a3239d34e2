-- with: _spend
SELECT csp, bu_id,
       (arg_max(spent, position) - arg_min(spent, position)) / (max(n) - 1) AS mean_change
FROM winsorized GROUP BY csp, bu_id
