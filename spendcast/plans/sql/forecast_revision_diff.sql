-- with: _forecast
,
old_rows AS (
  SELECT fo_business_unit_id, year_month, spend, forecast_flag, count(*) AS n
  FROM published_forecast WHERE csp = 'AWS'
  GROUP BY fo_business_unit_id, year_month, spend, forecast_flag
),
new_rows AS (
  SELECT fo_business_unit_id, year_month, spend, forecast_flag, count(*) AS n
  FROM shaped GROUP BY fo_business_unit_id, year_month, spend, forecast_flag
),
diff AS (
  SELECT coalesce(o.fo_business_unit_id, w.fo_business_unit_id) AS fo_business_unit_id,
         coalesce(o.year_month, w.year_month) AS year_month,
         coalesce(o.spend, w.spend) AS spend,
         coalesce(o.forecast_flag, w.forecast_flag) AS forecast_flag,
         coalesce(o.n, 0) - coalesce(w.n, 0) AS d
  FROM old_rows o FULL OUTER JOIN new_rows w
    ON o.fo_business_unit_id IS NOT DISTINCT FROM w.fo_business_unit_id
   AND o.year_month IS NOT DISTINCT FROM w.year_month
   AND o.spend IS NOT DISTINCT FROM w.spend
   AND o.forecast_flag IS NOT DISTINCT FROM w.forecast_flag
)
SELECT CASE WHEN d > 0 THEN 'removed' ELSE 'added' END AS side,
       fo_business_unit_id, year_month, spend, forecast_flag, CAST(abs(d) AS BIGINT) AS copies
FROM diff WHERE d <> 0
