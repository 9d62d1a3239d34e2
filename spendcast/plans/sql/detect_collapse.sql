-- with: _forecast
SELECT csp, bu_id, recent_mean, forecast_mean, forecast_min,
       recent_mean > 0 AND low AS collapsed, low AS collapsed_aws
FROM collapse
