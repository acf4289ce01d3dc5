WITH bronze_cust AS (
  SELECT *, NULL::VARCHAR AS loyalty_tier FROM cust_feed
  UNION ALL BY NAME
  SELECT * FROM cust_feed_v2
),
cells AS (
  SELECT 'bronze_cust' AS table_name, 'cust_id' AS column_name, cust_id AS value FROM bronze_cust
  UNION ALL
  SELECT 'bronze_cust' AS table_name, 'event_type' AS column_name, event_type AS value FROM bronze_cust
  UNION ALL
  SELECT 'bronze_cust' AS table_name, 'event_ts' AS column_name, event_ts AS value FROM bronze_cust
  UNION ALL
  SELECT 'bronze_cust' AS table_name, 'first_name' AS column_name, first_name AS value FROM bronze_cust
  UNION ALL
  SELECT 'bronze_cust' AS table_name, 'last_name' AS column_name, last_name AS value FROM bronze_cust
  UNION ALL
  SELECT 'bronze_cust' AS table_name, 'email' AS column_name, email AS value FROM bronze_cust
  UNION ALL
  SELECT 'bronze_cust' AS table_name, 'phone' AS column_name, phone AS value FROM bronze_cust
  UNION ALL
  SELECT 'bronze_cust' AS table_name, 'addr_city' AS column_name, addr_city AS value FROM bronze_cust
  UNION ALL
  SELECT 'bronze_cust' AS table_name, 'addr_state' AS column_name, addr_state AS value FROM bronze_cust
  UNION ALL
  SELECT 'bronze_cust' AS table_name, 'addr_postal' AS column_name, addr_postal AS value FROM bronze_cust
  UNION ALL
  SELECT 'bronze_cust' AS table_name, 'loyalty_tier' AS column_name, loyalty_tier AS value FROM bronze_cust
  UNION ALL
  SELECT 'bronze_cust' AS table_name, 'source_file' AS column_name, source_file AS value FROM bronze_cust
  UNION ALL
  SELECT 'bronze_comm' AS table_name, 'cust_id' AS column_name, cust_id AS value FROM comm_feed
  UNION ALL
  SELECT 'bronze_comm' AS table_name, 'event_type' AS column_name, event_type AS value FROM comm_feed
  UNION ALL
  SELECT 'bronze_comm' AS table_name, 'event_ts' AS column_name, event_ts AS value FROM comm_feed
  UNION ALL
  SELECT 'bronze_comm' AS table_name, 'reach_via' AS column_name, reach_via AS value FROM comm_feed
  UNION ALL
  SELECT 'bronze_comm' AS table_name, 'source_file' AS column_name, source_file AS value FROM comm_feed
)
SELECT table_name, column_name,
       regexp_replace(regexp_replace(value, '\p{L}', 'a', 'g'), '\p{Nd}', '9', 'g') AS value_format,
       count(*)::BIGINT AS row_count, count(DISTINCT value)::BIGINT AS distinct_values, min(value) AS example
FROM cells
GROUP BY ALL
