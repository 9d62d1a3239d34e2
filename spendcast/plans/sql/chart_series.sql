-- with: _stored
SELECT fo_business_unit_id, CASE WHEN forecast_flag THEN 'Forecast' ELSE 'Actual' END AS series,
       month, spend
FROM stored ORDER BY fo_business_unit_id, series, month
