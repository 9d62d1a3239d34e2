-- with: _stored
SELECT fo_business_unit_id, business_unit_name, year_month, month, spend, forecast_flag
FROM stored ORDER BY fo_business_unit_id, year_month
