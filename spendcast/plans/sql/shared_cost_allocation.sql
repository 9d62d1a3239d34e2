-- with: _clean_lines
, sums AS (
    SELECT csp, month, business_unit_id AS bu_id, sum(cost) AS own FROM clean_lines
    WHERE month <> CAST(strftime(current_date, '%Y%m') AS INTEGER) GROUP BY ALL
), pools AS (
    SELECT csp, month, own AS pool FROM sums WHERE bu_id = 20
), recipients AS (
    SELECT s.*, p.pool, sum(s.own) OVER (PARTITION BY s.csp, s.month) AS everything
    FROM sums s JOIN pools p USING (csp, month) JOIN business_units u ON u.fo_business_unit_id = s.bu_id
    WHERE s.own > 0 AND s.bu_id <> 20 AND u.is_unallocated_bu = false AND u.is_all_bu IS NOT TRUE
), shares AS (
    SELECT *, CAST(abs(pool) * 100 AS HUGEINT) * CAST(own * 100 AS HUGEINT) AS product, CAST(everything * 100 AS HUGEINT) AS divisor
    FROM recipients
), ranked AS (
    SELECT *, product // divisor AS cents,
        row_number() OVER (PARTITION BY csp, month ORDER BY product % divisor DESC, bu_id) AS place,
        CAST(abs(pool) * 100 AS HUGEINT) - sum(product // divisor) OVER (PARTITION BY csp, month) AS left_over
    FROM shares
), split AS (
    SELECT csp, month, bu_id, own AS own_cost, sign(pool) * (cents + CASE WHEN place <= left_over THEN 1 ELSE 0 END) / 100.0 AS shared_cost FROM ranked
    UNION ALL
    SELECT csp, month, 20, 0, pool FROM pools p WHERE NOT EXISTS (SELECT 1 FROM recipients r WHERE r.csp = p.csp AND r.month = p.month)
)
SELECT csp, month, bu_id, own_cost, shared_cost, own_cost + shared_cost AS total_cost FROM split
