SELECT cust_id, event_type, event_ts, first_name, last_name, email, phone, addr_city, addr_state, addr_postal, source_file,
       NULL::VARCHAR AS loyalty_tier FROM cust_feed
UNION ALL
SELECT cust_id, event_type, event_ts, first_name, last_name, email, phone, addr_city, addr_state, addr_postal, source_file,
       loyalty_tier FROM cust_feed_v2
