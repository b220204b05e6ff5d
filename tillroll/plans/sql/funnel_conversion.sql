-- needs: event_funnel
SELECT sort_order, event_type, stage_label, event_count,
       CAST((2 * event_count * 10000 + first_count) // (2 * first_count) AS DOUBLE) / 100 AS pct_of_initial
FROM (
  SELECT *, first_value(event_count) OVER (ORDER BY sort_order ASC, event_type ASC NULLS LAST
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_count
  FROM (
    SELECT CAST(CASE event_type WHEN 'view' THEN 1 WHEN 'cart' THEN 2 WHEN 'wishlist' THEN 3
                                WHEN 'purchase' THEN 4 ELSE 5 END AS INTEGER) AS sort_order,
           event_type,
           upper(substring(event_type, 1, 1)) || lower(substring(event_type, 2)) AS stage_label,
           event_count
    FROM event_funnel
  ) s
) t
