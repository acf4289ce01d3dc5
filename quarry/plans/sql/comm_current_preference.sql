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
),
silver AS (
  SELECT cust_id_int AS cust_id, event_type, event_ts_parsed, first_name, last_name, email, phone, addr_city, addr_state, addr_postal, ingest_ts, source_file
  FROM tagged WHERE dq_failure_reasons IS NULL
),
bronze_comm AS (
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
),
parents AS (SELECT DISTINCT cust_id AS sc_cust_id FROM silver),
fk AS (
  SELECT c.*, p.sc_cust_id, CASE WHEN p.sc_cust_id IS NULL THEN 'FK_MISSING_CUSTOMER' END AS ref_failure
  FROM comm_tagged AS c LEFT JOIN parents AS p ON c.cust_id_int = p.sc_cust_id
  WHERE c.dq_reasons IS NULL
),
silver_comm AS (
  SELECT cust_id_int AS cust_id, event_type, event_ts_parsed AS event_ts, reach_via_norm AS reach_via, ingest_ts, source_file
  FROM fk WHERE ref_failure IS NULL
),
pref_events AS (
  SELECT cust_id, event_type, event_ts, reach_via, ingest_ts, source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY cust_id, event_ts, reach_via
      ORDER BY ingest_ts DESC NULLS LAST, source_file DESC NULLS LAST, event_type DESC NULLS LAST) AS rn
    FROM silver_comm) AS s WHERE rn = 1
),
pref AS (
  SELECT cust_id, reach_via, event_ts AS eff_start,
         lead(event_ts) OVER (PARTITION BY cust_id ORDER BY event_ts NULLS FIRST, ingest_ts NULLS FIRST, source_file NULLS FIRST, event_type NULLS FIRST, reach_via NULLS FIRST) AS eff_end,
         lead(event_ts) OVER (PARTITION BY cust_id ORDER BY event_ts NULLS FIRST, ingest_ts NULLS FIRST, source_file NULLS FIRST, event_type NULLS FIRST, reach_via NULLS FIRST) IS NULL AS is_current,
         event_type, ingest_ts, source_file
  FROM pref_events
)
SELECT cust_id, reach_via, eff_start AS pref_since FROM pref WHERE is_current
