SELECT zone_name,
       CAST(count(*) FILTER (WHERE payment_amount IS NOT NULL AND NOT isnan(payment_amount)) AS BIGINT) AS paid_readings,
       coalesce(sum(payment_amount) FILTER (WHERE payment_amount IS NOT NULL AND NOT isnan(payment_amount)), 0.0) AS total_payment,
       sum(payment_amount) FILTER (WHERE payment_amount IS NOT NULL AND NOT isnan(payment_amount))
         / nullif(count(*) FILTER (WHERE payment_amount IS NOT NULL AND NOT isnan(payment_amount)), 0) AS avg_payment
FROM joined_facts GROUP BY 1
