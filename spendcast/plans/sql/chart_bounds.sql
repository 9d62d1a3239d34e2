-- with: _stored
SELECT fo_business_unit_id,
       min(month) FILTER (WHERE forecast_flag) AS forecast_start,
       max(month) FILTER (WHERE forecast_flag) AS forecast_end,
       CASE WHEN count(*) FILTER (WHERE forecast_flag) > 0
             AND count(*) FILTER (WHERE NOT forecast_flag) > 0
            THEN max(month) FILTER (WHERE NOT forecast_flag) END AS boundary
FROM stored GROUP BY fo_business_unit_id
