WITH bronze_comm AS (
  SELECT f.cust_id, f.event_type, f.event_ts, f.reach_via, i.landed_at AS ingest_ts, f.source_file
  FROM comm_feed AS f LEFT JOIN inbound_files AS i ON i.file_name = f.source_file
)
SELECT * FROM bronze_comm
