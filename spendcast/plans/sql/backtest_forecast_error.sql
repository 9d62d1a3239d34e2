-- with: _aws_before_last_year, _rollup, _models, _backtest
SELECT fo_business_unit_id, year_month, forecast, actual, abs_error FROM errors
