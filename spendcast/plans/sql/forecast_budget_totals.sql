-- with: _forecast
,
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY csp, fo_business_unit_id, forecast_flag ORDER BY year_month DESC) AS back
  FROM shaped
)
SELECT csp, fo_business_unit_id,
       min(year_month) FILTER (WHERE forecast_flag) AS first_forecast_month,
       sum(spend) FILTER (WHERE forecast_flag) AS forecast_total,
       sum(spend) FILTER (WHERE NOT forecast_flag AND back <= 12) AS actual_last_12
FROM ranked GROUP BY csp, fo_business_unit_id
