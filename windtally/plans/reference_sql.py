"""Reference SQL (DuckDB dialect) for the batch jobs, used by the tests as an independent
statement of what each job returns.

Each constant is a complete query over views named like the landed tables (`sale_messages`,
`sale_upload_lines`, `stat_requests`). They share common table expressions built below:

* `sales`: valid deliveries decoded with the sale defaults, one row per arrival_seq;
* `keyed`: sales plus key, window_start and window_end (W = 300 s);
* `flagged`: keyed sales plus clock_start and late (R = W).

Times are returned as UTC timestamps without time zone.
"""

# Decoding: drop one byte-order mark, classify, then read the three fields. DuckDB's JSON
# reader tolerates trailing commas, which strict JSON rejects, so they are tested separately.
_DECODED = r"""
m AS (SELECT DISTINCT arrival_seq, topic_partition, topic_offset, msg_value,
             timezone('UTC', msg_ts) AS ts
      FROM sale_messages),
b AS (SELECT *, CASE WHEN starts_with(msg_value, chr(65279)) THEN substr(msg_value, 2)
                     ELSE msg_value END AS body
      FROM m),
c AS (SELECT *,
        CASE WHEN msg_value IS NULL THEN 'null'
             WHEN regexp_full_match(msg_value, '[\x00-\x20]*') THEN 'empty'
             WHEN NOT json_valid(body) OR regexp_matches(body, ',\s*[}\]]') THEN 'not_json'
             WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
             WHEN coalesce(json_type(body, '$.id'), '') IN ('OBJECT', 'ARRAY')
               OR coalesce(json_type(body, '$.make'), '') IN ('OBJECT', 'ARRAY')
               OR coalesce(json_type(body, '$.year'), '') IN ('OBJECT', 'ARRAY')
             THEN 'bad_field' END AS reason
      FROM b),
decoded AS (SELECT arrival_seq, topic_partition, topic_offset, msg_value, ts, reason,
        CASE WHEN reason IS NOT NULL THEN NULL
             WHEN json_type(body, '$.id') IS NULL THEN '' ELSE json_extract_string(body, '$.id') END AS id,
        CASE WHEN reason IS NOT NULL THEN NULL
             WHEN json_type(body, '$.make') IS NULL THEN '' ELSE json_extract_string(body, '$.make') END AS make,
        CASE WHEN reason IS NOT NULL THEN NULL
             WHEN json_type(body, '$.year') IS NULL THEN '' ELSE json_extract_string(body, '$.year') END AS year
      FROM c),
sales AS (SELECT arrival_seq, topic_partition, topic_offset, id, make, year, ts
          FROM decoded WHERE reason IS NULL)"""

# The statistic key: trim characters up to U+0020, null as 'null', join with '_', lower-case.
_KEY = r"""lower(coalesce(regexp_replace({y}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'null')
      || '_' || coalesce(regexp_replace({m}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'null'))"""


def _key(year: str = "year", make: str = "make") -> str:
    return _KEY.format(y=year, m=make)


def _windowed(w_us: int = 300_000_000, source: str = "sales") -> str:
    return f""",
keyed AS (SELECT *, {_key()} AS key,
                 make_timestamp(epoch_us(ts) // {w_us} * {w_us}) AS window_start,
                 make_timestamp(epoch_us(ts) // {w_us} * {w_us} + {w_us}) AS window_end
          FROM {source})"""


_FLAGGED = """,
clocked AS (SELECT *, max(window_start) OVER (ORDER BY arrival_seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock_start
            FROM keyed),
flagged AS (SELECT *, window_start <= clock_start - INTERVAL 300 SECOND AS late FROM clocked)"""

_LATE_AWARE = """,
late_aware AS (SELECT key, window_start, any_value(window_end) AS window_end,
                      arg_max({'make': make, 'year': year}, arrival_seq) AS l, count(*) AS quantity
               FROM flagged WHERE NOT late GROUP BY key, window_start),
stats AS (SELECT key, window_start, window_end, l.make AS make, l.year AS year, quantity
          FROM late_aware)"""

_RETAINED = """,
retained AS (SELECT * FROM stats
             WHERE window_start > (SELECT max(window_start) FROM stats) - INTERVAL 300 SECOND)"""

_BASE = "WITH " + _DECODED.strip() + _windowed()

DECODE_SALES = "WITH " + _DECODED.strip() + """
SELECT * FROM sales"""

QUARANTINE_BAD_RECORDS = "WITH " + _DECODED.strip() + """
SELECT arrival_seq, topic_partition, topic_offset, msg_value, ts AS msg_ts, reason
FROM decoded WHERE reason IS NOT NULL"""

NORMALIZE_KEYS = _BASE + """
SELECT year, make, any_value(key) AS key, count(*) AS sales FROM keyed GROUP BY year, make"""

REKEY_SALES = _BASE + """
SELECT arrival_seq, key, id, make, year, ts FROM keyed"""

KEY_COLLISIONS = _BASE + r""",
pairs AS (SELECT key,
                 lower(coalesce(regexp_replace(year, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'null')) AS py,
                 lower(coalesce(regexp_replace(make, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'null')) AS pm
          FROM keyed)
SELECT key, list_sort(list(DISTINCT py)) AS years, count(DISTINCT (py, pm)) AS pairs,
       count(*) AS sales
FROM pairs GROUP BY key HAVING count(DISTINCT (py, pm)) >= 2"""

ASSIGN_WINDOWS = _BASE + """
SELECT arrival_seq, key, ts, window_start, window_end FROM keyed"""

WINDOWED_COUNT = _BASE + """
SELECT key, window_start, any_value(window_end) AS window_end, count(*) AS quantity
FROM keyed GROUP BY key, window_start"""

_STATS_FROM_KEYED = """
SELECT key, window_start, any_value(window_end) AS window_end,
       arg_max({'make': make, 'year': year}, arrival_seq).make AS make,
       arg_max({'make': make, 'year': year}, arrival_seq).year AS year,
       count(*) AS quantity
FROM keyed GROUP BY key, window_start"""

WINDOWED_STATS = _BASE + _STATS_FROM_KEYED

HOURLY_STATS = "WITH " + _DECODED.strip() + _windowed(3_600_000_000) + _STATS_FROM_KEYED

RUNNING_STATS = _BASE + """
SELECT arrival_seq, key, window_start, make, year,
       count(*) OVER (PARTITION BY key, window_start ORDER BY arrival_seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS quantity
FROM keyed"""

FLAG_LATE = _BASE + _FLAGGED + """
SELECT arrival_seq, key, window_start, clock_start, late FROM flagged"""

FLAG_LATE_BY_PARTITION = _BASE + """,
clocked AS (SELECT *, max(window_start) OVER (PARTITION BY topic_partition ORDER BY arrival_seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock_start
            FROM keyed)
SELECT arrival_seq, topic_partition, key, window_start, clock_start,
       window_start <= clock_start - INTERVAL 300 SECOND AS late
FROM clocked"""

WINDOW_STATS_LATE_AWARE = _BASE + _FLAGGED + _LATE_AWARE + """
SELECT * FROM stats"""

RETAINED_STATS = _BASE + _FLAGGED + _LATE_AWARE + _RETAINED + """
SELECT * FROM retained"""

LATE_DROP_SUMMARY = _BASE + _FLAGGED + """
SELECT window_start, count(*) AS late_sales, count(DISTINCT key) AS keys,
       min(arrival_seq) AS first_arrival, max(arrival_seq) AS last_arrival
FROM flagged WHERE late GROUP BY window_start"""

# The store after the first half of the topic: sales up to the median arrival_seq.
_HALF_BASE = _BASE.replace(
    "FROM sale_messages)",
    "FROM sale_messages WHERE arrival_seq <= "
    "(SELECT quantile_disc(arrival_seq, 0.5) FROM sale_messages))", 1)

STORE_AS_OF_ARRIVAL = _HALF_BASE + _FLAGGED + _LATE_AWARE + _RETAINED + """
SELECT * FROM retained"""

FETCH_WINDOWS = _BASE + _FLAGGED + _LATE_AWARE + f"""
SELECT * FROM stats
WHERE key = {_key("'2024'", "'Aurelia'")}
  AND window_start BETWEEN TIMESTAMP '2024-05-06 06:00:00' AND TIMESTAMP '2024-05-06 08:00:00'
ORDER BY window_start"""

LATEST_PER_KEY = _BASE + _FLAGGED + _LATE_AWARE + """
SELECT key, window_start, window_end, make, year, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY window_start DESC) AS rn
  FROM stats WHERE window_start <= TIMESTAMP '2024-05-06 12:00:00') WHERE rn = 1"""

LOOKUP_STATISTIC = _HALF_BASE + _FLAGGED + _LATE_AWARE + _RETAINED + f"""
SELECT key, make, year, quantity, window_start FROM retained
WHERE key = {_key("' 2024'", "'AURELIA'")}
  AND window_start BETWEEN TIMESTAMP '1970-01-01 00:00:00' AND TIMESTAMP '2024-05-07 02:00:00'
ORDER BY window_start DESC LIMIT 1"""


def _lookup_many(table: str) -> str:
    return f""",
req AS (SELECT request_id, timezone('UTC', requested_at) AS requested_at,
               {_key()} AS key FROM stat_requests),
ans AS (SELECT r.request_id, r.requested_at, r.key, s.window_start, s.make, s.year, s.quantity,
               row_number() OVER (PARTITION BY r.request_id ORDER BY s.window_start DESC) AS rn
        FROM req r LEFT JOIN {table} s
          ON s.key = r.key AND s.window_start <= r.requested_at)
SELECT request_id, requested_at, key, window_start, make, year, quantity FROM ans WHERE rn = 1"""


LOOKUP_MANY = _BASE + _FLAGGED + _LATE_AWARE + _lookup_many("stats")

LOOKUP_MANY_RETAINED = _BASE + _FLAGGED + _LATE_AWARE + _RETAINED + _lookup_many("retained")

# The store of the moment a request was asked at: sales up to seen_seq, windows live by then.
ANSWER_REQUESTS_LIVE = _BASE + _FLAGGED + """,
consumed AS (SELECT arrival_seq, clock_start, max(ts) OVER (ORDER BY arrival_seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS consumed_at FROM flagged),
moments AS (SELECT consumed_at, max(arrival_seq) AS seen_seq, max(clock_start) AS clock
            FROM consumed GROUP BY consumed_at),
req AS (SELECT request_id, timezone('UTC', requested_at) AS requested_at, """ + _key() + """ AS key
        FROM stat_requests),
seen AS (SELECT req.*, seen_seq, clock FROM req ASOF LEFT JOIN moments
         ON requested_at >= consumed_at)
SELECT request_id, requested_at, s.key, seen_seq, max(f.window_start) AS window_start,
       arg_max({'v': f.make}, f.arrival_seq).v AS make,
       arg_max({'v': f.year}, f.arrival_seq).v AS year,
       nullif(count(f.arrival_seq), 0) AS quantity
FROM seen s LEFT JOIN (SELECT * FROM flagged WHERE NOT late) f
  ON f.key = s.key AND f.arrival_seq <= seen_seq AND f.window_start > clock - INTERVAL 300 SECOND
GROUP BY ALL"""

# A window closes with the first sale of any window that starts 300 s or more after it.
PUBLISH_CLOSED_WINDOWS = _BASE + _FLAGGED + _LATE_AWARE + """,
firsts AS (SELECT window_start AS later, min(arrival_seq) AS first_seq FROM keyed GROUP BY ALL)
SELECT stats.*, min(first_seq) AS closed_seq
FROM stats JOIN firsts ON later >= window_start + INTERVAL 300 SECOND GROUP BY ALL"""

LOOKUP_MISS_REASONS = _BASE + _FLAGGED + _LATE_AWARE + _RETAINED + """,
req AS (SELECT request_id, timezone('UTC', requested_at) AS requested_at, """ + _key() + """ AS key
        FROM stat_requests)
SELECT request_id, key,
       CASE WHEN EXISTS (SELECT 1 FROM retained s WHERE s.key = req.key
                         AND s.window_start <= req.requested_at) THEN 'hit'
            WHEN EXISTS (SELECT 1 FROM stats s WHERE s.key = req.key
                         AND s.window_start <= req.requested_at) THEN 'expired'
            ELSE 'no_sales' END AS outcome
FROM req"""

DEDUPE_REDELIVERIES = """
SELECT topic_partition, topic_offset,
       arg_min(arrival_seq, arrival_seq) AS arrival_seq,
       arg_min({'k': msg_key}, arrival_seq).k AS msg_key,
       arg_min({'v': msg_value}, arrival_seq).v AS msg_value,
       timezone('UTC', arg_min(msg_ts, arrival_seq)) AS msg_ts,
       count(DISTINCT arrival_seq) AS deliveries
FROM sale_messages GROUP BY topic_partition, topic_offset"""

OFFSET_AUDIT = """
WITH per_message AS (
  SELECT topic_partition, topic_offset, count(*) AS n, count(DISTINCT arrival_seq) AS d
  FROM sale_messages GROUP BY topic_partition, topic_offset)
SELECT topic_partition, sum(n)::BIGINT AS row_count, sum(d)::BIGINT AS deliveries,
       count(*) AS messages, count(*) FILTER (WHERE d > 1) AS redelivered,
       (sum(n) - sum(d))::BIGINT AS copies, min(topic_offset) AS min_offset,
       max(topic_offset) AS max_offset,
       max(topic_offset) - min(topic_offset) + 1 - count(*) AS gaps
FROM per_message GROUP BY topic_partition"""

_FIRST = "WITH " + _DECODED.strip() + """,
first AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic_partition, topic_offset
                                 ORDER BY arrival_seq) AS rn FROM decoded) WHERE rn = 1)"""

EXACTLY_ONCE_STATS = (_FIRST + """,
first_sales AS (SELECT * FROM first WHERE reason IS NULL)"""
                      + _windowed(source="first_sales") + _STATS_FROM_KEYED)

REPEATED_SALE_IDS = _FIRST + """
SELECT id, count(*) AS messages, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT msg_value) = 1 AS same_payload
FROM first WHERE reason IS NULL AND id IS NOT NULL AND id <> ''
GROUP BY id HAVING count(*) >= 2"""

RESTART_OVERCOUNT = _BASE + """,
per_message AS (SELECT key, window_start, topic_partition, topic_offset, count(*) AS d
                FROM keyed GROUP BY ALL)
SELECT key, window_start, sum(d)::BIGINT AS counted, count(*) AS distinct_messages,
       (sum(d) - count(*))::BIGINT AS extra
FROM per_message GROUP BY key, window_start HAVING sum(d) > count(*)"""

TRACE_RECORDS = _BASE + """
SELECT arrival_seq, key, id, make, year, ts,
       'Transforming car with key: ' || key || ', value: Car{id=''' || coalesce(id, 'null')
       || ''', make=''' || coalesce(make, 'null') || ''', year=''' || coalesce(year, 'null')
       || '''}. [PREDICTABLE].' AS trace
FROM keyed"""

TRANSFORM_RECORDS = REKEY_SALES

# Uploaded files: lines with one trailing CR removed, classified like payloads.
_UPLOADS = r"""
WITH l AS (SELECT DISTINCT file_name, line_no, timezone('UTC', loaded_at) AS loaded_at,
                  regexp_replace(line, '\r$', '') AS text FROM sale_upload_lines),
b AS (SELECT *, CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS body
      FROM l),
c AS (SELECT *,
        CASE WHEN regexp_full_match(text, '[\x00-\x20]*') THEN 'blank'
             WHEN NOT json_valid(body) OR regexp_matches(body, ',\s*[}\]]') THEN 'bad'
             WHEN json_type(body) <> 'OBJECT' THEN 'bad'
             WHEN coalesce(json_type(body, '$.id'), '') IN ('OBJECT', 'ARRAY')
               OR coalesce(json_type(body, '$.make'), '') IN ('OBJECT', 'ARRAY')
               OR coalesce(json_type(body, '$.year'), '') IN ('OBJECT', 'ARRAY') THEN 'bad'
             ELSE 'valid' END AS class
      FROM b),
loaded AS (SELECT file_name, loaded_at, line_no,
        CASE WHEN json_type(body, '$.id') IS NULL THEN '' ELSE json_extract_string(body, '$.id') END AS id,
        CASE WHEN json_type(body, '$.make') IS NULL THEN '' ELSE json_extract_string(body, '$.make') END AS make,
        CASE WHEN json_type(body, '$.year') IS NULL THEN '' ELSE json_extract_string(body, '$.year') END AS year
      FROM c WHERE class = 'valid')"""

BULK_LOAD_UPLOAD_FILES = _UPLOADS + f"""
SELECT file_name, loaded_at, line_no, id, make, year, {_key()} AS key, loaded_at AS ts
FROM loaded"""

UPLOAD_VALIDATION_REPORT = _UPLOADS + """,
per_load AS (SELECT file_name, loaded_at, count(*) AS lines,
                    count(*) FILTER (WHERE class = 'blank') AS blank,
                    count(*) FILTER (WHERE class = 'bad') AS bad,
                    count(*) FILTER (WHERE class = 'valid') AS valid
             FROM c GROUP BY file_name, loaded_at)
SELECT *, count(*) OVER (PARTITION BY file_name) AS loads,
       loaded_at = min(loaded_at) OVER (PARTITION BY file_name) AS first_load
FROM per_load"""


def _upload_stats(where: str) -> str:
    return _UPLOADS + f""",
k AS (SELECT *, {_key()} AS key,
             make_timestamp(epoch_us(loaded_at) // 300000000 * 300000000) AS window_start
      FROM loaded {where})
SELECT key, window_start, window_start + INTERVAL 300 SECOND AS window_end,
       arg_max({{'make': make, 'year': year}}, (loaded_at, file_name, line_no)).make AS make,
       arg_max({{'make': make, 'year': year}}, (loaded_at, file_name, line_no)).year AS year,
       count(*) AS quantity
FROM k GROUP BY key, window_start"""


UPLOAD_FILE_STATS = _upload_stats("")

UPLOAD_FIRST_LOAD_STATS = _upload_stats(
    "WHERE (file_name, loaded_at) IN (SELECT (file_name, min(timezone('UTC', loaded_at))) "
    "FROM sale_upload_lines GROUP BY file_name)")

# Statistics the streaming store ends with over first deliveries only (redeliveries dropped).
EXACTLY_ONCE_STREAM_STATS = (_FIRST + """,
first_sales AS (SELECT * FROM first WHERE reason IS NULL)"""
                             + _windowed(source="first_sales") + _FLAGGED + _LATE_AWARE
                             + _RETAINED + """
SELECT * FROM retained""")

LATE_SALES_SIDE_OUTPUT = _BASE + _FLAGGED + """
SELECT arrival_seq, key, id, make, year, ts, window_start, clock_start FROM flagged WHERE late"""

READ_SALES_STREAM = """
SELECT DISTINCT arrival_seq, topic_partition, topic_offset, msg_key, msg_value,
       timezone('UTC', msg_ts) AS msg_ts
FROM sale_messages"""

STREAM_UPLOAD_FILES = _upload_stats("") .replace(
    "FROM k GROUP BY key, window_start",
    "FROM k WHERE window_start = (SELECT max(window_start) FROM k) GROUP BY key, window_start")

# Each message once, one clock per partition; windows that some partition could still add to.
LIVE_TOPIC_STORE = (_FIRST + """,
first_sales AS (SELECT * FROM first WHERE reason IS NULL)""" + _windowed(source="first_sales") + """,
clocked AS (SELECT *, max(window_start) OVER (PARTITION BY topic_partition ORDER BY topic_offset
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock FROM keyed),
counted AS (SELECT key, window_start, window_end, count(*) AS quantity,
                   arg_max({'make': make, 'year': year}, (ts, topic_partition, topic_offset)) AS l
            FROM clocked WHERE window_start > clock - INTERVAL 300 SECOND GROUP BY ALL)
SELECT key, window_start, window_end, l.make AS make, l.year AS year, quantity FROM counted
WHERE window_start > (SELECT min(c) FROM (SELECT max(clock) AS c FROM clocked
                                          GROUP BY topic_partition)) - INTERVAL 300 SECOND""")
