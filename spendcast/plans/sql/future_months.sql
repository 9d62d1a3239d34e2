-- with: _spend
SELECT csp, bu_id, CAST(h AS INTEGER) AS h, CAST(last_month + to_months(CAST(h AS INTEGER)) AS DATE) AS month
FROM (SELECT csp, bu_id, last_month, unnest(range(1, 13)) AS h FROM bounds)
