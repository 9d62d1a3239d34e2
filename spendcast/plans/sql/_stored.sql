-- Stored forecast rows of provider AWS (any letter case) with unit names.
WITH stored AS (
  SELECT f.fo_business_unit_id, u.business_unit_name, f.year_month,
         CAST(strptime(f.year_month, '%Y%m') AS DATE) AS month,
         CAST(f.spend AS DOUBLE) AS spend, f.forecast_flag
  FROM published_forecast f
  LEFT JOIN business_units u ON u.fo_business_unit_id = f.fo_business_unit_id
  WHERE upper(f.csp) = 'AWS'
),
chart_units AS (
  SELECT fo_business_unit_id,
         CASE WHEN arg_min(business_unit_name, year_month) IS NULL
                OR arg_min(business_unit_name, year_month) = ''
              THEN 'BU ' || CAST(fo_business_unit_id AS VARCHAR)
              ELSE arg_min(business_unit_name, year_month) END AS name
  FROM stored GROUP BY fo_business_unit_id
),
chart_index AS (
  SELECT fo_business_unit_id,
         CAST(row_number() OVER (ORDER BY fo_business_unit_id) AS INTEGER) AS chart_no,
         CAST(count(*) OVER () AS INTEGER) AS chart_total,
         name,
         name || '  (BU ID: ' || CAST(fo_business_unit_id AS VARCHAR) || ')' AS title
  FROM chart_units
)
