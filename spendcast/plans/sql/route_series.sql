-- with: _forecast
SELECT csp, bu_id, m, n, method FROM routes
