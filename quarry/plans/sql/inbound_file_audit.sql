WITH all_rows AS (
  SELECT source_file, md5(concat_ws('|', coalesce(cust_id, '<null>'), coalesce(event_type, '<null>'), coalesce(event_ts, '<null>'),
         coalesce(first_name, '<null>'), coalesce(last_name, '<null>'), coalesce(email, '<null>'), coalesce(phone, '<null>'),
         coalesce(addr_city, '<null>'), coalesce(addr_state, '<null>'), coalesce(addr_postal, '<null>'), '1')) AS h
  FROM cust_feed
  UNION ALL
  SELECT source_file, md5(concat_ws('|', coalesce(cust_id, '<null>'), coalesce(event_type, '<null>'), coalesce(event_ts, '<null>'),
         coalesce(first_name, '<null>'), coalesce(last_name, '<null>'), coalesce(email, '<null>'), coalesce(phone, '<null>'),
         coalesce(addr_city, '<null>'), coalesce(addr_state, '<null>'), coalesce(addr_postal, '<null>'),
         coalesce(loyalty_tier, '<null>'), '2')) AS h
  FROM cust_feed_v2
  UNION ALL
  SELECT source_file, md5(concat_ws('|', coalesce(cust_id, '<null>'), coalesce(event_type, '<null>'), coalesce(event_ts, '<null>'),
         coalesce(reach_via, '<null>'), '3')) AS h
  FROM comm_feed
),
per_file AS (SELECT source_file, count(*) AS rows_loaded, count(DISTINCT h) AS distinct_rows FROM all_rows GROUP BY source_file)
SELECT i.file_name, i.feed, i.landed_at, coalesce(p.rows_loaded, 0)::BIGINT AS rows_loaded,
       coalesce(p.distinct_rows, 0)::BIGINT AS distinct_rows
FROM inbound_files AS i LEFT JOIN per_file AS p ON p.source_file = i.file_name
