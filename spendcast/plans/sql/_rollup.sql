,
params AS (
  SELECT CAST(strftime(current_date, '%Y%m') AS INTEGER) AS a
),
lines AS (
  SELECT c.* REPLACE (upper(c.csp) AS csp) FROM source_lines c, params
  WHERE upper(c.csp) IN (SELECT p FROM providers) AND c.month <> params.a
),
unit_facts AS (
  SELECT fo_business_unit_id AS id, business_unit_name AS name,
         is_all_bu IS TRUE AS is_total, is_unallocated_bu IS FALSE AS is_allocated,
         coalesce(bool_or(is_all_bu) OVER (), FALSE) AS any_total,
         coalesce(bool_or(is_all_bu AND fo_business_unit_id IS NULL) OVER (), FALSE) AS nameless_total
  FROM business_units
),
-- The member units of every root that is no total, as one list.
families AS (
  SELECT root_bu_id AS root, list(DISTINCT bu_id) AS members
  FROM bu_hierarchy
  GROUP BY root_bu_id
  HAVING NOT EXISTS (
    SELECT 1 FROM unit_facts f
    WHERE f.nameless_total OR (f.is_total AND f.id = root_bu_id) OR (f.any_total AND root_bu_id IS NULL))
),
-- A series per role of a unit: as a total it takes every line (no list), as an allocated root those of its members.
series_owners AS (
  SELECT id, name, CAST(NULL AS BIGINT[]) AS members FROM unit_facts WHERE is_total
  UNION ALL
  SELECT id, name, members FROM unit_facts JOIN families ON root = id WHERE is_allocated
),
owned AS (
  SELECT l.csp, o.id AS bu_id, o.name AS business_unit_name, o.members IS NULL AS as_total,
         l.month AS ym, l.service, l.spent
  FROM (SELECT csp, business_unit_id, month, service, sum(cost) AS spent FROM lines GROUP BY ALL) l
  JOIN series_owners o ON o.members IS NULL OR list_contains(o.members, l.business_unit_id)
),
monthly AS (
  SELECT csp, bu_id, business_unit_name, as_total,
         make_date(CAST(ym // 100 AS INTEGER), CAST(ym % 100 AS INTEGER), 1) AS month,
         CAST(sum(spent) AS DOUBLE) AS monthly_spent
  FROM owned GROUP BY ALL
),
bounds AS (
  SELECT csp, bu_id, arg_min(business_unit_name, month) AS business_unit_name,
         min(month) AS first_month, max(month) AS last_month, count(*) AS month_count,
         CAST(datediff('month', min(month), max(month)) + 1 AS INTEGER) AS n
  FROM monthly GROUP BY csp, bu_id
),
calendar AS (
  SELECT csp, bu_id, business_unit_name, month_count, n, first_month, last_month,
         CAST(unnest(range(0, n)) AS INTEGER) AS position
  FROM bounds
),
filled AS (
  SELECT c.csp, c.bu_id, c.business_unit_name, c.month_count, c.n, c.first_month, c.last_month,
         c.position, CAST(c.first_month + to_months(c.position) AS DATE) AS month,
         coalesce(m.monthly_spent, 0.0) AS raw_spent,
         greatest(coalesce(m.monthly_spent, 0.0), 0.0) AS spent
  FROM calendar c
  LEFT JOIN monthly m
    ON m.csp = c.csp AND m.bu_id IS NOT DISTINCT FROM c.bu_id
   AND m.month = CAST(c.first_month + to_months(c.position) AS DATE)
),
stats AS (
  SELECT csp, bu_id, max(spent) AS max_spent,
         quantile_cont(spent, 0.25) AS q1, quantile_cont(spent, 0.75) AS q3
  FROM filled GROUP BY csp, bu_id
),
routed AS (
  SELECT b.*, s.max_spent, s.q1, s.q3,
         s.q1 - 1.5 * (s.q3 - s.q1) AS lower, s.q3 + 1.5 * (s.q3 - s.q1) AS upper,
         b.month_count >= 6 AND s.max_spent > 0 AS holt_route
  FROM bounds b JOIN stats s ON s.csp = b.csp AND s.bu_id IS NOT DISTINCT FROM b.bu_id
),
winsorized AS (
  SELECT f.csp, f.bu_id, f.business_unit_name, f.month, f.position, f.n,
         least(greatest(f.spent, r.lower), r.upper) AS spent
  FROM filled f JOIN routed r ON r.csp = f.csp AND r.bu_id IS NOT DISTINCT FROM f.bu_id
  WHERE r.holt_route
)
