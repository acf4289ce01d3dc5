SELECT cust_id, event_type, event_ts, first_name, last_name, email, phone, addr_city, addr_state, addr_postal,
       count(*)::BIGINT AS copies, count(DISTINCT source_file)::BIGINT AS files, min(source_file) AS first_file,
       max(source_file) AS last_file
FROM cust_feed
GROUP BY ALL
HAVING count(*) > 1
