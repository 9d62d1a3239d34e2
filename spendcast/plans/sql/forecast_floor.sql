-- with: _forecast
SELECT c.csp, c.bu_id, f.h, CAST(b.last_month + to_months(f.h) AS DATE) AS month, c.floor,
       greatest(f.log_fc, c.floor) AS spend
FROM collapse c
JOIN holt_fc f ON f.csp = c.csp AND f.bu_id IS NOT DISTINCT FROM c.bu_id
JOIN bounds b ON b.csp = c.csp AND b.bu_id IS NOT DISTINCT FROM c.bu_id
WHERE c.recent_mean > 0 AND c.low
