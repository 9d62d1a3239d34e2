,
holt_start AS (
  SELECT csp, bu_id, n,
    CASE WHEN n >= 10
      THEN regr_intercept(spent, CAST(position + 1 AS DOUBLE)) FILTER (WHERE position < 10)
      ELSE max(spent) FILTER (WHERE position = 0) END AS level0,
    CASE WHEN n >= 10
      THEN regr_slope(spent, CAST(position + 1 AS DOUBLE)) FILTER (WHERE position < 10)
      ELSE max(spent) FILTER (WHERE position = 1) - max(spent) FILTER (WHERE position = 0) END AS trend0,
    CASE WHEN n >= 10
      THEN regr_intercept(ln(1 + spent), CAST(position + 1 AS DOUBLE)) FILTER (WHERE position < 10)
      ELSE max(ln(1 + spent)) FILTER (WHERE position = 0) END AS log_level0,
    CASE WHEN n >= 10
      THEN regr_slope(ln(1 + spent), CAST(position + 1 AS DOUBLE)) FILTER (WHERE position < 10)
      ELSE max(ln(1 + spent)) FILTER (WHERE position = 1)
         - max(ln(1 + spent)) FILTER (WHERE position = 0) END AS log_trend0
  FROM winsorized GROUP BY csp, bu_id, n
),
holt_fold(csp, bu_id, n, t, level, trend, log_level, log_trend) AS (
  SELECT csp, bu_id, n, 0, level0, trend0, log_level0, log_trend0 FROM holt_start
  UNION ALL
  SELECT f.csp, f.bu_id, f.n, f.t + 1,
    0.6 * w.spent + (1 - 0.6) * (f.level + 0.8 * f.trend),
    0.5 * ((0.6 * w.spent + (1 - 0.6) * (f.level + 0.8 * f.trend)) - f.level)
      + (1 - 0.5) * 0.8 * f.trend,
    0.6 * ln(1 + w.spent) + (1 - 0.6) * (f.log_level + 0.8 * f.log_trend),
    0.5 * ((0.6 * ln(1 + w.spent) + (1 - 0.6) * (f.log_level + 0.8 * f.log_trend)) - f.log_level)
      + (1 - 0.5) * 0.8 * f.log_trend
  FROM holt_fold f
  JOIN winsorized w
    ON w.csp = f.csp AND w.bu_id IS NOT DISTINCT FROM f.bu_id AND w.position = f.t
),
phis AS (
  SELECT CAST(a.h AS INTEGER) AS h, sum(pow(0.8, b.k)) AS phi_sum
  FROM range(1, 13) a(h) JOIN range(1, 13) b(k) ON b.k <= a.h
  GROUP BY a.h
),
holt_fc AS (
  SELECT f.csp, f.bu_id, p.h,
         f.level + p.phi_sum * f.trend AS plain,
         exp(f.log_level + p.phi_sum * f.log_trend) - 1 AS log_fc
  FROM holt_fold f CROSS JOIN phis p
  WHERE f.t = f.n
),
trend_stats AS (
  SELECT csp, bu_id, n,
         avg(spent) FILTER (WHERE position >= n - 3) AS recent_mean,
         max(spent) FILTER (WHERE position = 0) AS first_value,
         max(spent) FILTER (WHERE position = n - 1) AS last_value
  FROM winsorized GROUP BY csp, bu_id, n
),
collapse AS (
  SELECT s.csp, s.bu_id, s.recent_mean, s.first_value, s.last_value,
         avg(f.plain) AS forecast_mean, min(f.plain) AS forecast_min,
         (avg(f.plain) < 0.6 * s.recent_mean OR min(f.plain) < 0.4 * s.recent_mean) AS low,
         CASE WHEN s.last_value < s.first_value AND s.last_value < 0.5 * s.recent_mean THEN 0.0
              ELSE greatest(0.05 * s.last_value, 0.02 * s.recent_mean, 0.0) END AS floor
  FROM trend_stats s
  JOIN holt_fc f ON f.csp = s.csp AND f.bu_id IS NOT DISTINCT FROM s.bu_id
  GROUP BY s.csp, s.bu_id, s.recent_mean, s.first_value, s.last_value
),
catalog AS (
  SELECT fo_business_unit_id AS id FROM business_units
  WHERE is_unallocated_bu = FALSE OR is_all_bu = TRUE
),
routes AS (
  SELECT r.csp, r.bu_id, r.month_count AS m, r.n, r.first_month, r.last_month,
         CASE WHEN r.month_count < 6 THEN 'linear'
              WHEN r.max_spent = 0 THEN 'zero'
              WHEN c.recent_mean > 0 AND c.low THEN 'holt_log'
              ELSE 'holt' END AS method,
         CASE WHEN r.month_count < 6 THEN 'linear'
              WHEN r.max_spent = 0 THEN 'zero'
              WHEN c.low THEN 'holt_log'
              ELSE 'holt' END AS method_aws
  FROM routed r
  LEFT JOIN collapse c ON c.csp = r.csp AND c.bu_id IS NOT DISTINCT FROM r.bu_id
  WHERE r.bu_id IN (SELECT id FROM catalog)
),
lin AS (
  SELECT csp, bu_id,
         CASE WHEN max(n) = 1 THEN 0.0 ELSE regr_slope(spent, position) END AS slope,
         CASE WHEN max(n) = 1 THEN max(spent) ELSE regr_intercept(spent, position) END AS intercept
  FROM filled WHERE month_count < 6 GROUP BY csp, bu_id
),
actual_rows AS (
  SELECT r.csp, r.bu_id, f.month,
         CASE WHEN r.method IN ('holt', 'holt_log') THEN w.spent ELSE f.spent END AS spend,
         FALSE AS is_forecast
  FROM routes r
  JOIN filled f ON f.csp = r.csp AND f.bu_id IS NOT DISTINCT FROM r.bu_id
  LEFT JOIN winsorized w
    ON w.csp = f.csp AND w.bu_id IS NOT DISTINCT FROM f.bu_id AND w.position = f.position
),
forecast_both AS (
  SELECT r.csp, r.bu_id, CAST(r.last_month + to_months(p.h) AS DATE) AS month,
         CASE r.method
           WHEN 'linear' THEN greatest(0.0, l.intercept + l.slope * (r.n - 1 + p.h))
           WHEN 'zero' THEN 0.0
           WHEN 'holt' THEN hf.plain
           ELSE greatest(hf.log_fc, c.floor) END AS spend,
         CASE r.method_aws
           WHEN 'linear' THEN greatest(0.0, l.intercept + l.slope * (r.n - 1 + p.h))
           WHEN 'zero' THEN 0.0
           WHEN 'holt' THEN hf.plain
           ELSE greatest(hf.log_fc, c.floor) END AS spend_aws,
         TRUE AS is_forecast
  FROM routes r CROSS JOIN phis p
  LEFT JOIN lin l ON l.csp = r.csp AND l.bu_id IS NOT DISTINCT FROM r.bu_id
  LEFT JOIN holt_fc hf ON hf.csp = r.csp AND hf.bu_id IS NOT DISTINCT FROM r.bu_id AND hf.h = p.h
  LEFT JOIN collapse c ON c.csp = r.csp AND c.bu_id IS NOT DISTINCT FROM r.bu_id
),
forecast_rows AS (
  SELECT csp, bu_id, month, spend, is_forecast FROM forecast_both
),
stacked AS (
  SELECT * FROM actual_rows UNION ALL SELECT * FROM forecast_rows
),
stacked_aws AS (
  SELECT * FROM actual_rows
  UNION ALL SELECT csp, bu_id, month, spend_aws AS spend, is_forecast FROM forecast_both
),
shaped AS (
  SELECT upper(csp) AS csp, CAST(bu_id AS BIGINT) AS fo_business_unit_id,
         strftime(month, '%Y%m') AS year_month,
         CASE WHEN round_even(round_even(spend * 1e8, 0) / 1e6, 0) / 100 = 0 THEN 0.0
              ELSE round_even(round_even(spend * 1e8, 0) / 1e6, 0) / 100 END AS spend,
         is_forecast AS forecast_flag
  FROM stacked
),
shaped_aws AS (
  SELECT upper(csp) AS csp, CAST(bu_id AS BIGINT) AS fo_business_unit_id,
         strftime(month, '%Y%m') AS year_month,
         CASE WHEN round_even(round_even(spend * 1e8, 0) / 1e6, 0) / 100 = 0 THEN 0.0
              ELSE round_even(round_even(spend * 1e8, 0) / 1e6, 0) / 100 END AS spend,
         is_forecast AS forecast_flag
  FROM stacked_aws
)
