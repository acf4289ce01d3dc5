WITH bronze AS (
  SELECT f.cust_id, f.event_type, f.event_ts, f.first_name, f.last_name, f.email, f.phone,
         f.addr_city, f.addr_state, f.addr_postal, f.loyalty_tier, i.landed_at AS ingest_ts, f.source_file
  FROM (
    SELECT *, NULL::VARCHAR AS loyalty_tier FROM cust_feed
    UNION ALL BY NAME
    SELECT * FROM cust_feed_v2
  ) AS f
  LEFT JOIN inbound_files AS i ON i.file_name = f.source_file
)
SELECT * FROM bronze
