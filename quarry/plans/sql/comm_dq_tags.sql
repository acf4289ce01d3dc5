WITH bronze_comm AS (
  SELECT f.cust_id, f.event_type, f.event_ts, f.reach_via, i.landed_at AS ingest_ts, f.source_file
  FROM comm_feed AS f LEFT JOIN inbound_files AS i ON i.file_name = f.source_file
),
comm_tagged0 AS (
  SELECT cust_id, event_type, event_ts, reach_via, ingest_ts, source_file,
         CASE WHEN regexp_full_match(trim(cust_id, ' '), '[+-]?[0-9]+') THEN try_cast(trim(cust_id, ' ') AS INTEGER) END AS cust_id_int,
         CASE WHEN regexp_full_match(event_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}([0-9]{2})?)')
      THEN (try_strptime(substr(event_ts, 1, 19), '%Y-%m-%dT%H:%M:%S')
            - to_minutes(CASE WHEN substr(event_ts, 20) = 'Z' THEN 0
                              ELSE (CASE WHEN substr(event_ts, 20, 1) = '-' THEN -1 ELSE 1 END)
                                   * (CAST(substr(event_ts, 21, 2) AS INTEGER) * 60
                                      + coalesce(try_cast(nullif(substr(event_ts, 23, 2), '') AS INTEGER), 0)) END)
           ) AT TIME ZONE 'UTC' END AS event_ts_parsed,
         lower(trim(reach_via, ' ')) AS reach_via_norm
  FROM bronze_comm
),
comm_tagged1 AS (
  SELECT *, list_filter([
      CASE WHEN cust_id_int IS NULL THEN 'MISSING_CUST_ID' END,
      CASE WHEN event_ts_parsed IS NULL THEN 'MISSING_EVENT_TS' END], lambda x: x IS NOT NULL) AS dq_reasons_arr
  FROM comm_tagged0
),
comm_tagged AS (
  SELECT *, CASE WHEN len(dq_reasons_arr) > 0 THEN array_to_string(dq_reasons_arr, ',') END AS dq_reasons
  FROM comm_tagged1
)
SELECT * FROM comm_tagged
