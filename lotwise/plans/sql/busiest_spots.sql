SELECT zone_name, CAST(rank AS INTEGER) AS rank, spot_id, occupied_events, readings FROM (
    SELECT zone_name, spot_id, occupied_events, readings,
           row_number() OVER (PARTITION BY zone_name ORDER BY occupied_events DESC, spot_id) AS rank
    FROM (SELECT zone_name, spot_id, CAST(sum(is_occupied) AS BIGINT) AS occupied_events, CAST(count(*) AS BIGINT) AS readings
          FROM joined_facts GROUP BY 1, 2)
) WHERE rank <= 10
