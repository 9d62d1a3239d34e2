-- with: _forecast
SELECT f.csp, f.bu_id, f.h, CAST(b.last_month + to_months(f.h) AS DATE) AS month, f.plain AS forecast
FROM holt_fc f JOIN bounds b ON b.csp = f.csp AND b.bu_id IS NOT DISTINCT FROM f.bu_id
