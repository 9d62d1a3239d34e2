-- with: _forecast_all
,
provider_rows AS (
  SELECT csp, count(*) AS monthly_rows FROM monthly GROUP BY csp
)
SELECT p.csp, p.monthly_rows,
       count(r.bu_id) AS series,
       count(*) FILTER (WHERE r.method = 'linear') AS linear,
       count(*) FILTER (WHERE r.method = 'zero') AS zero,
       count(*) FILTER (WHERE r.method = 'holt') AS holt,
       count(*) FILTER (WHERE r.method = 'holt_log') AS holt_log,
       CAST(coalesce(sum(r.n + 12), 0) AS BIGINT) AS output_rows
FROM provider_rows p LEFT JOIN routes r ON r.csp = p.csp
GROUP BY p.csp, p.monthly_rows
