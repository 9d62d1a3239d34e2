-- with: _spend
SELECT csp, bu_id, avg(spent) AS recent_mean
FROM winsorized WHERE position >= n - 3
GROUP BY csp, bu_id
