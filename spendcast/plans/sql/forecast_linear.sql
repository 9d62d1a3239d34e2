-- with: _forecast
SELECT s.csp, s.bu_id, s.month, s.spend, s.is_forecast
FROM stacked s JOIN routes r ON r.csp = s.csp AND r.bu_id IS NOT DISTINCT FROM s.bu_id
WHERE r.method = 'linear'
