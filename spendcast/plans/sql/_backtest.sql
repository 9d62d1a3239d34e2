,
observed AS (
  SELECT upper(c.csp) AS csp, o.id AS bu_id, CAST(c.month AS VARCHAR) AS year_month,
         greatest(CAST(sum(c.cost) AS DOUBLE), 0.0) AS spent
  FROM chargeback c
  JOIN params ON c.month <> params.a
  JOIN series_owners o ON o.members IS NULL OR list_contains(o.members, c.business_unit_id)
  WHERE upper(c.csp) IN (SELECT p FROM providers)
  GROUP BY upper(c.csp), o.id, o.members IS NULL, c.month
),
test_window AS (
  SELECT strftime(current_date - INTERVAL 1 YEAR, '%Y%m') AS lo,
         strftime(current_date - INTERVAL 1 MONTH, '%Y%m') AS hi
),
errors AS (
  SELECT s.csp, s.fo_business_unit_id, s.year_month, s.spend AS forecast,
         coalesce(o.spent, 0.0) AS actual,
         abs(s.spend - coalesce(o.spent, 0.0)) AS abs_error
  FROM shaped s
  CROSS JOIN test_window w
  LEFT JOIN observed o
    ON o.csp = s.csp AND o.bu_id = s.fo_business_unit_id AND o.year_month = s.year_month
  WHERE s.forecast_flag AND s.year_month BETWEEN w.lo AND w.hi
)