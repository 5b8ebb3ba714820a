SELECT zone_name, CAST(hour(event_timestamp) AS INTEGER) AS hour_of_day,
       CAST(count(*) FILTER (WHERE payment_amount IS NOT NULL AND NOT isnan(payment_amount)) AS BIGINT) AS paid_readings,
       coalesce(sum(payment_amount) FILTER (WHERE payment_amount IS NOT NULL AND NOT isnan(payment_amount)), 0.0) AS total_payment,
       CAST(count(*) FILTER (WHERE payment_amount IS NOT NULL AND NOT isnan(payment_amount) AND payment_amount < 0) AS BIGINT) AS refunds,
       coalesce(sum(payment_amount) FILTER (WHERE payment_amount IS NOT NULL AND NOT isnan(payment_amount) AND payment_amount < 0), 0.0) AS refund_total
FROM joined_facts
GROUP BY 1, 2
