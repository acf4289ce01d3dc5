WITH bronze AS (
  SELECT f.cust_id, f.event_type, f.event_ts, f.first_name, f.last_name, f.email, f.phone,
         f.addr_city, f.addr_state, f.addr_postal, f.loyalty_tier, i.landed_at AS ingest_ts, f.source_file
  FROM (
    SELECT *, NULL::VARCHAR AS loyalty_tier FROM cust_feed
    UNION ALL BY NAME
    SELECT * FROM cust_feed_v2
  ) AS f
  LEFT JOIN inbound_files AS i ON i.file_name = f.source_file
),
norm AS (
  SELECT cust_id, event_type, event_ts,
         lower(trim(first_name, ' ')) AS first_name, lower(trim(last_name, ' ')) AS last_name,
         lower(trim(email, ' ')) AS email, trim(phone, ' ') AS phone, trim(addr_city, ' ') AS addr_city,
         trim(addr_state, ' ') AS addr_state, trim(addr_postal, ' ') AS addr_postal,
         loyalty_tier, ingest_ts, source_file,
         CASE WHEN regexp_full_match(trim(cust_id, ' '), '[+-]?[0-9]+') THEN try_cast(trim(cust_id, ' ') AS INTEGER) END AS cust_id_int,
         CASE WHEN regexp_full_match(event_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}([0-9]{2})?)')
      THEN (try_strptime(substr(event_ts, 1, 19), '%Y-%m-%dT%H:%M:%S')
            - to_minutes(CASE WHEN substr(event_ts, 20) = 'Z' THEN 0
                              ELSE (CASE WHEN substr(event_ts, 20, 1) = '-' THEN -1 ELSE 1 END)
                                   * (CAST(substr(event_ts, 21, 2) AS INTEGER) * 60
                                      + coalesce(try_cast(nullif(substr(event_ts, 23, 2), '') AS INTEGER), 0)) END)
           ) AT TIME ZONE 'UTC' END AS event_ts_parsed
  FROM bronze
),
tagged0 AS (
  SELECT *, list_filter([
      CASE WHEN cust_id_int IS NULL THEN 'MISSING_CUST_ID' END,
      CASE WHEN event_ts_parsed IS NULL THEN 'MISSING_EVENT_TS' END,
      CASE WHEN addr_state IS NOT NULL AND length(addr_state) <> 2 THEN 'INVALID_STATE_LEN' END],
      lambda x: x IS NOT NULL) AS dq_reasons_arr
  FROM norm
),
tagged AS (
  SELECT *, CASE WHEN len(dq_reasons_arr) > 0 THEN array_to_string(dq_reasons_arr, ',') END AS dq_failure_reasons
  FROM tagged0
)
SELECT source_file, max(ingest_ts) AS landed_at, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE dq_failure_reasons IS NULL)::BIGINT AS valid_rows,
       count(*) FILTER (WHERE dq_failure_reasons IS NOT NULL)::BIGINT AS quarantined_rows,
       count(*) FILTER (WHERE list_contains(dq_reasons_arr, 'MISSING_CUST_ID'))::BIGINT AS missing_cust_id,
       count(*) FILTER (WHERE list_contains(dq_reasons_arr, 'MISSING_EVENT_TS'))::BIGINT AS missing_event_ts,
       count(*) FILTER (WHERE list_contains(dq_reasons_arr, 'INVALID_STATE_LEN'))::BIGINT AS invalid_state_len
FROM tagged GROUP BY source_file
