-- with: _forecast
,
open_month AS (
  SELECT make_date(a // 100, a % 100, 1) AS first_day FROM params
)
SELECT r.csp, r.bu_id, r.last_month, r.method,
       CAST(least(12, datediff('month', r.last_month, o.first_day) - 1) AS INTEGER) AS past_months
FROM routes r, open_month o
WHERE datediff('month', r.last_month, o.first_day) > 1
