-- with: _forecast
SELECT csp, bu_id, month, spend, is_forecast FROM stacked
