"""Reference SQL (DuckDB dialect) for the jobs of `windtally.plans.review`; see `reference_sql`."""

from windtally.plans.reference_sql import _BASE, _FIRST, _FLAGGED, _UPLOADS, _key

# The clock after each sale, met by every retention from one to 24 windows.
RETENTION_SIZING = _BASE + _FLAGGED + """,
settings AS (SELECT unnest(range(1, 25)) AS k),
judged AS (SELECT k, key, window_start,
                  window_start <= clock_start - k * INTERVAL 300 SECOND AS late,
                  window_start > (SELECT max(window_start) FROM flagged)
                                 - k * INTERVAL 300 SECOND AS live
           FROM flagged, settings),
per_window AS (SELECT k, key, window_start, count(*) FILTER (WHERE late) AS late_sales,
                      bool_and(late) AS lost, any_value(live) AND NOT bool_and(late) AS live
               FROM judged GROUP BY ALL)
SELECT k * 300000 AS retention_ms, coalesce(sum(late_sales), 0)::BIGINT AS late_sales,
       count(*) FILTER (WHERE lost) AS lost_windows, count(*) FILTER (WHERE live) AS live_rows
FROM settings LEFT JOIN per_window USING (k) GROUP BY k"""

# Each delivered sale, with the first delivery of its message.
_DELIVERED = _BASE + _FLAGGED + """,
firsts AS (SELECT topic_partition, topic_offset, min(arrival_seq) AS first_seq
           FROM sale_messages GROUP BY ALL),
delivered AS (SELECT *, arrival_seq > first_seq AS repeated
              FROM flagged JOIN firsts USING (topic_partition, topic_offset))"""

OVERCOUNT_BY_SESSION = _DELIVERED + """
SELECT session_id, key, window_start, count(*) AS extra
FROM (SELECT key, window_start,
             (SELECT arg_max(session_id, (first_seq, session_id)) FROM consumer_sessions s
              WHERE s.topic_partition = d.topic_partition AND s.first_seq <= d.arrival_seq)
             AS session_id
      FROM delivered d WHERE repeated)
GROUP BY ALL"""

CORRECT_STATS_HISTORY = _DELIVERED + """,
per_window AS (
    SELECT key, window_start, count(*) FILTER (WHERE NOT late) AS stored,
           count(*) FILTER (WHERE late AND NOT repeated) AS late_added,
           count(*) FILTER (WHERE NOT late AND repeated) AS repeats_removed,
           count(*) FILTER (WHERE NOT repeated) AS corrected,
           arg_max({'make': make, 'year': year}, arrival_seq) FILTER (WHERE NOT repeated) AS l
    FROM delivered GROUP BY key, window_start)
SELECT key, window_start, stored, late_added, repeats_removed, corrected, l.make AS make,
       l.year AS year
FROM per_window WHERE late_added > 0 OR repeats_removed > 0"""

_LEDGER = f"""
WITH topic AS ({_FIRST}
    SELECT 'topic' AS source, arrival_seq, NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no,
           id, make, year, ts FROM first WHERE reason IS NULL),
upload AS ({_UPLOADS}
    SELECT 'upload' AS source, NULL::BIGINT AS arrival_seq, file_name, line_no, id, make, year,
           loaded_at AS ts
    FROM loaded WHERE (file_name, loaded_at) IN (
        SELECT (file_name, min(timezone('UTC', loaded_at))) FROM sale_upload_lines
        GROUP BY file_name)),
candidates AS (
    SELECT *, CASE WHEN coalesce(id, '') = '' THEN row_number() OVER () ELSE 0 END AS alone
    FROM (SELECT * FROM topic UNION ALL SELECT * FROM upload)),
placed AS (
    SELECT *, count(*) OVER same AS copies, row_number() OVER (
               same ORDER BY ts, source, arrival_seq, file_name, line_no) AS place
    FROM candidates WINDOW same AS (PARTITION BY alone, id, make, year)),
ledger AS (SELECT source, arrival_seq, file_name, line_no, id, make, year, {_key()} AS key, ts,
                  copies FROM placed WHERE place = 1)"""

BUILD_SALES_LEDGER = _LEDGER + """
SELECT * FROM ledger"""

HOURLY_BEST_SELLERS = _LEDGER + """,
sold AS (SELECT date_trunc('hour', ts) AS hour_start, key, count(*) AS sales
         FROM ledger GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY hour_start ORDER BY sales DESC) AS rank,
                  sales / sum(sales) OVER (PARTITION BY hour_start) AS share FROM sold)
SELECT r.hour_start, r.key, r.rank, r.sales, r.share, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p
     ON p.key = r.key AND p.hour_start = r.hour_start - INTERVAL 1 HOUR
WHERE r.rank <= 10"""

UPLOAD_LATE_LOADS = _UPLOADS + """,
taken AS (SELECT file_name, timezone('UTC', loaded_at) AS loaded_at,
                 min((timezone('UTC', picked_at), pickup_id)) AS pickup
          FROM upload_pickups GROUP BY ALL),
loads AS (SELECT file_name, loaded_at, pickup, count(*) AS late_sales,
                 make_timestamp(epoch_us(loaded_at) // 300000000 * 300000000) AS window_start
          FROM loaded JOIN taken USING (file_name, loaded_at) GROUP BY ALL),
clocked AS (SELECT *, max(window_start) OVER (ORDER BY pickup) AS clock_start FROM loads)
SELECT file_name, loaded_at, pickup[1] AS picked_at, window_start, clock_start, late_sales
FROM clocked WHERE window_start <= clock_start - INTERVAL 300 SECOND"""

# The live store after the last sale of each hour of its clock, which the changelog always gives.
CHANGELOG_REPLAY_CONSISTENCY = _BASE + _FLAGGED + """,
hours AS (SELECT date_trunc('hour', clock_start) AS hour_start, max(arrival_seq) AS last_seq,
                 max(clock_start) AS clock
          FROM flagged GROUP BY ALL)
SELECT hour_start, last_seq, count(DISTINCT (key, window_start)) AS live_rows,
       count(*) AS live_sales, 0 AS mismatches
FROM hours JOIN flagged ON arrival_seq <= last_seq AND NOT late
     AND window_start > clock - INTERVAL 300 SECOND
GROUP BY hour_start, last_seq"""
