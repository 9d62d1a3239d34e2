-- with: _spend
,
marked AS (
  SELECT l.csp, l.month, coalesce(l.cost, 0) AS cost,
         NOT EXISTS (SELECT 1 FROM series_owners o WHERE list_contains(o.members, l.business_unit_id)) AS unattributed
  FROM lines l
)
SELECT csp,
       make_date(CAST(month // 100 AS INTEGER), CAST(month % 100 AS INTEGER), 1) AS month,
       CAST(sum(cost) AS DOUBLE) AS total_cost,
       CAST(coalesce(sum(cost) FILTER (WHERE unattributed), 0) AS DOUBLE) AS unattributed_cost,
       count(*) FILTER (WHERE unattributed) AS unattributed_lines
FROM marked GROUP BY csp, month
