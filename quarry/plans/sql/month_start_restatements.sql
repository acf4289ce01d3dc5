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
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(ingest_ts) AT TIME ZONE 'UTC') + INTERVAL 1 MONTH,
                                max(ingest_ts) AT TIME ZONE 'UTC', INTERVAL 1 MONTH)) AT TIME ZONE 'UTC' AS month_start
  FROM silver
),
-- one dimension per month start from the rows ingested by then, and one from all rows
known AS (
  SELECT month_start, 'then' AS kind, silver.* FROM months JOIN silver ON ingest_ts <= month_start
  UNION ALL
  SELECT month_start, 'now', silver.* FROM months CROSS JOIN silver
),
dedup AS (
  SELECT * FROM known
  QUALIFY row_number() OVER (PARTITION BY month_start, kind, cust_id, event_ts_parsed, first_name, last_name, email, phone, addr_city, addr_state, addr_postal
    ORDER BY ingest_ts DESC NULLS LAST, source_file DESC NULLS LAST, event_type DESC NULLS LAST) = 1
),
versions AS (
  SELECT *, lead(event_ts_parsed) OVER (PARTITION BY month_start, kind, cust_id ORDER BY event_ts_parsed NULLS FIRST, ingest_ts NULLS FIRST, source_file NULLS FIRST, event_type NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, addr_city NULLS FIRST, addr_state NULLS FIRST, addr_postal NULLS FIRST) AS eff_end
  FROM dedup
),
valid AS (
  SELECT month_start, kind, cust_id, (first_name, last_name, email, phone, addr_city, addr_state, addr_postal) AS attributes
  FROM versions WHERE event_ts_parsed <= month_start AND (eff_end IS NULL OR eff_end > month_start)
)
SELECT m.month_start, count(t.cust_id) AS reported, count(*) FILTER (n.cust_id IS NOT NULL AND t.cust_id IS NULL) AS added,
       count(*) FILTER (n.cust_id IS NOT NULL AND t.cust_id IS NOT NULL AND n.attributes IS DISTINCT FROM t.attributes) AS changed
FROM months AS m
LEFT JOIN (SELECT * FROM valid WHERE kind = 'now') AS n ON n.month_start = m.month_start
LEFT JOIN (SELECT * FROM valid WHERE kind = 'then') AS t ON t.month_start = m.month_start AND t.cust_id = n.cust_id
GROUP BY m.month_start
