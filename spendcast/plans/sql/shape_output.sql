-- with: _forecast
SELECT csp, fo_business_unit_id, year_month, spend, forecast_flag FROM shaped
