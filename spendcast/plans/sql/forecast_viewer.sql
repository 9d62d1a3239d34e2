-- with: _stored
SELECT s.fo_business_unit_id, c.chart_no, c.chart_total, c.title, s.month,
       CASE WHEN s.forecast_flag THEN 'Forecast' ELSE 'Actual' END AS series, s.spend,
       CASE WHEN s.spend IS NULL THEN NULL ELSE '$' || format('{:,.0f}', s.spend) END AS spend_label,
       strftime(s.month, '%b %Y') AS month_label
FROM stored s JOIN chart_index c ON c.fo_business_unit_id = s.fo_business_unit_id
ORDER BY s.fo_business_unit_id, s.month
