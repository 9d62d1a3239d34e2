-- with: _all_before_last_year, _rollup, _models, _backtest
SELECT e.csp, r.method,
       count(DISTINCT e.fo_business_unit_id) AS series,
       count(*) AS forecast_months,
       sum(e.forecast) AS forecast_total,
       sum(e.actual) AS actual_total,
       avg(e.abs_error) AS mean_abs_error,
       sum(e.abs_error) / nullif(sum(e.actual), 0.0) AS wape
FROM errors e
JOIN routes r ON r.csp = e.csp AND r.bu_id = e.fo_business_unit_id
GROUP BY e.csp, r.method
