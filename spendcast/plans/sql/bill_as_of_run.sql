WITH runs AS (
    SELECT run_id, upper(csp) AS csp, open_month, started_at, row_number() OVER (PARTITION BY upper(csp) ORDER BY started_at, run_id) AS turn
    FROM forecast_runs WHERE status = 'success' AND upper(csp) IN ('AWS', 'AZURE', 'GCP', 'OCI')
), parents AS (
    SELECT DISTINCT h.root_bu_id AS bu_id, h.bu_id AS member FROM bu_hierarchy h JOIN business_units u ON u.fo_business_unit_id = h.root_bu_id
    WHERE u.is_unallocated_bu = false AND u.is_all_bu IS NOT TRUE
), totals AS (
    SELECT fo_business_unit_id AS bu_id FROM business_units WHERE is_all_bu
), seen AS (
    -- Every run with every line that it saw.
    SELECT r.csp, r.turn, c.business_unit_id AS member, c.month, sum(c.cost) AS cost
    FROM runs r JOIN chargeback c ON upper(c.csp) = r.csp AND c.loaded_at <= r.started_at AND c.month <> r.open_month GROUP BY ALL
), bills AS (
    SELECT csp, turn, bu_id, month, coalesce(sum(cost), 0) AS amount FROM seen JOIN parents USING (member) GROUP BY ALL
    UNION ALL
    SELECT csp, turn, bu_id, month, coalesce(sum(cost), 0) FROM seen CROSS JOIN totals GROUP BY ALL
), changes AS (
    SELECT coalesce(n.csp, o.csp) AS csp, coalesce(n.turn, o.turn + 1) AS turn, coalesce(n.bu_id, o.bu_id) AS bu_id,
        coalesce(n.month, o.month) AS month, coalesce(n.amount, 0) AS amount, coalesce(n.amount, 0) - coalesce(o.amount, 0) AS change
    FROM bills n FULL JOIN bills o ON n.csp = o.csp AND n.turn = o.turn + 1 AND n.bu_id = o.bu_id AND n.month = o.month
)
SELECT r.run_id, c.csp, c.bu_id, strptime(CAST(c.month AS VARCHAR), '%Y%m')::DATE AS month, c.amount::DOUBLE AS monthly_spent, c.change::DOUBLE AS change
FROM changes c JOIN runs r USING (csp, turn) WHERE c.change <> 0
