"""Reference SQL (DuckDB dialect) stating what the queries return.

Each statement reads the raw tables registered as views under their own names
and spells out the definition directly, with window functions and subqueries
and no attention to scale. Tests run it next to the Spark query at small scale
and compare the results. Parameters take the queries' default values.
"""

from __future__ import annotations

# Calendar date and two-digit hour of epoch milliseconds in UTC.
_DATE = "CAST(DATE '1970-01-01' + CAST({ts} // 86400000 AS INTEGER) AS DATE)"
_HOUR = "lpad(CAST(({ts} % 86400000) // 3600000 AS VARCHAR), 2, '0')"

VALID_LAUNCHES = f"""
valid AS (
  SELECT DISTINCT msg_offset, mid, uid, appid, area, os, ch, type, vs, ts,
         {_DATE.format(ts="ts")} AS log_date, {_HOUR.format(ts="ts")} AS log_hour
  FROM startup_logs WHERE mid IS NOT NULL AND ts IS NOT NULL
)"""

DAU_ROWS = """
dau AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mid, log_date ORDER BY ts, msg_offset) AS rn FROM valid
  ) WHERE rn = 1
)"""

_ORDER_TIME = r"'^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$'"
_DECIMAL = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"

USABLE_ORDERS = f"""
usable AS (
  SELECT * EXCLUDE (total_amount, consignee_tel),
         CAST(trim(total_amount) AS DECIMAL(18,2)) AS total_amount,
         CASE WHEN consignee_tel IS NULL THEN NULL ELSE substr(consignee_tel, 1, 4) || '********' END
           AS consignee_tel,
         CAST(substr(create_time, 1, 10) AS DATE) AS create_date,
         substr(create_time, 12, 2) AS create_hour
  FROM order_info
  WHERE regexp_matches(create_time, {_ORDER_TIME})
    AND (total_amount IS NULL OR regexp_matches(trim(total_amount), {_DECIMAL}))
)"""

KEPT_ORDERS = """
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) AS rn FROM usable
  ) WHERE rn = 1
)"""

SALE_LINES = """
lines AS (
  SELECT d.order_detail_id, d.order_id, d.sku_id, d.sku_name, d.order_price, d.sku_num,
         k.user_id, k.province_id, k.create_date AS dt,
         u.user_gender, u.user_age, u.user_level,
         s.spu_id AS p_spu_id, s.sku_name AS p_sku_name, s.tm_id AS p_tm_id,
         s.category1_id, s.category1_name, s.category2_id, s.category2_name,
         s.category3_id, s.category3_name
  FROM order_detail d JOIN kept k ON d.order_id = k.id
  LEFT JOIN user_info u ON u.user_id = k.user_id
  LEFT JOIN sku_info s ON s.sku_id = d.sku_id
)"""

# One Han character, or a run of other letters and digits (RE2 has no class subtraction).
TOKEN_RE = r"'\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+'"


def _tokens(expr: str) -> str:
    return f"regexp_extract_all(lower(coalesce({expr}, '')), {TOKEN_RE})"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


L = _with(VALID_LAUNCHES)
LD = _with(VALID_LAUNCHES, DAU_ROWS)
OK = _with(USABLE_ORDERS, KEPT_ORDERS)
SL = _with(USABLE_ORDERS, KEPT_ORDERS, SALE_LINES)

NEW_DEVICES = L + """
SELECT first_date AS log_date, count(*) AS new_devices
FROM (SELECT mid, min(log_date) AS first_date FROM valid GROUP BY mid) GROUP BY 1"""

DEVICE_FIRST_SEEN = L + f"""
SELECT mid, min(ts) AS first_ts, {_DATE.format(ts="min(ts)")} AS first_date,
       count(*) AS launches, max(ts) AS last_ts
FROM valid GROUP BY mid"""

NEW_USERS = L + """
SELECT first_date AS log_date, count(*) AS new_users
FROM (SELECT uid, min(log_date) AS first_date FROM valid WHERE uid IS NOT NULL GROUP BY uid) GROUP BY 1"""

LAUNCH_COUNT = L + "SELECT log_date, count(*) AS launches FROM valid GROUP BY 1"

CUMULATIVE_DAU = LD + """
SELECT h.hour, (SELECT count(*) FROM dau WHERE log_date = DATE '2024-03-08' AND log_hour <= h.hour) AS dau_so_far
FROM (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS hour FROM range(24) t(i)) h"""

HOURLY_ACTIVE = L + "SELECT log_date, log_hour, count(DISTINCT mid) AS devices FROM valid GROUP BY 1, 2"

DAILY_ACTIVE_USERS = L + """
SELECT log_date, count(DISTINCT uid) AS users, count(DISTINCT mid) AS devices,
       count(*) FILTER (WHERE uid IS NULL) AS anonymous_launches
FROM valid GROUP BY 1"""

DAU_BY_DIMENSION = LD + "SELECT log_date, area, os, ch, vs, count(*) AS dau FROM dau GROUP BY ALL"

DAU_BY_PROVINCE = LD + """
SELECT d.log_date, p.province_id, p.name, count(*) AS dau
FROM dau d LEFT JOIN provinces p ON p.area_code = d.area GROUP BY ALL"""

PARSE_STARTUP_LOGS = L + "SELECT * FROM valid"

FIRST_ARRIVAL_DAU = L + """
SELECT mid, uid, appid, area, os, ch, type, vs, ts, log_date, log_hour FROM (
  SELECT *, row_number() OVER (PARTITION BY mid, log_date ORDER BY msg_offset) AS rn FROM valid
) WHERE rn = 1"""

DAU_FIRST_BATCH_RULE = L + """
SELECT batch_id, mid, uid, appid, area, os, ch, type, vs, ts, log_date, log_hour FROM (
  SELECT *, row_number() OVER (PARTITION BY mid, log_date ORDER BY batch_id, ts, msg_offset) AS rn
  FROM valid JOIN launch_arrivals USING (msg_offset)
) WHERE rn = 1"""

_CUT = """
cut AS (SELECT msg_offset AS c FROM (
  SELECT msg_offset, row_number() OVER (ORDER BY msg_offset) AS rn, count(*) OVER () AS n FROM valid
) WHERE rn = (n + 1) // 2),
hist AS (SELECT * FROM valid WHERE msg_offset <= (SELECT c FROM cut)),
batch AS (SELECT * FROM valid WHERE msg_offset > (SELECT c FROM cut))"""

LC = _with(VALID_LAUNCHES, _CUT)

EXCLUDE_SEEN_AS_OF = LC + """
SELECT * FROM batch b
WHERE b.mid NOT IN (SELECT mid FROM hist WHERE log_date = DATE '2024-03-08')"""

EXCLUDE_SEEN_BY_RECORD_DAY = LC + """
SELECT * FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.mid = b.mid AND h.log_date = b.log_date)"""

DEDUP_STAGE_COUNTS = LC + """,
after_seen AS (SELECT * FROM batch b
  WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.mid = b.mid AND h.log_date = b.log_date))
SELECT 'input' AS stage, count(*) AS row_count FROM batch
UNION ALL SELECT 'after_seen', count(*) FROM after_seen
UNION ALL SELECT 'after_first', count(*) FROM (SELECT DISTINCT mid, log_date FROM after_seen)"""

MERGE_SEEN_DEVICES = L + "SELECT DISTINCT log_date, mid FROM valid"

LATE_LAUNCHES = _with(
    """
v AS (SELECT DISTINCT msg_offset, mid, ts FROM startup_logs WHERE mid IS NOT NULL AND ts IS NOT NULL),
m AS (SELECT *, max(ts) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hm
      FROM v)"""
) + "SELECT msg_offset, mid, ts, hm - ts AS lateness_ms FROM m WHERE hm - ts > 3600000"

DAU_TOTAL = LD + "SELECT count(*) AS dau FROM dau WHERE log_date = DATE '2024-03-08'"

DAU_BY_HOUR = LD + "SELECT log_hour, count(*) AS dau FROM dau WHERE log_date = DATE '2024-03-08' GROUP BY 1"

GMV_TOTAL = OK + "SELECT CAST(sum(total_amount) AS DOUBLE) AS gmv FROM kept WHERE create_date = DATE '2024-03-08'"

GMV_BY_HOUR = OK + """
SELECT create_hour, CAST(sum(total_amount) AS DOUBLE) AS gmv
FROM kept WHERE create_date = DATE '2024-03-08' GROUP BY 1"""

_HOURS = "(SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS hour FROM range(24) t(i)) h"

DAU_HOURLY_COMPARISON = LD + f"""
SELECT h.hour,
  CAST((SELECT count(*) FROM dau WHERE log_date = DATE '2024-03-08' AND log_hour = h.hour) AS DOUBLE) AS today,
  CAST((SELECT count(*) FROM dau WHERE log_date = DATE '2024-03-07' AND log_hour = h.hour) AS DOUBLE)
    AS yesterday
FROM {_HOURS}"""

GMV_HOURLY_COMPARISON = OK + f"""
SELECT h.hour,
  CAST(coalesce((SELECT sum(total_amount) FROM kept
                 WHERE create_date = DATE '2024-03-08' AND create_hour = h.hour), 0) AS DOUBLE) AS today,
  CAST(coalesce((SELECT sum(total_amount) FROM kept
                 WHERE create_date = DATE '2024-03-07' AND create_hour = h.hour), 0) AS DOUBLE) AS yesterday
FROM {_HOURS}"""

REALTIME_TOTALS = _with(VALID_LAUNCHES, DAU_ROWS, USABLE_ORDERS, KEPT_ORDERS) + """
SELECT 1 AS position, 'dau' AS id, CAST(count(*) AS DOUBLE) AS value FROM dau WHERE log_date = DATE '2024-03-08'
UNION ALL
SELECT 2, 'new_mid', CAST(count(*) AS DOUBLE)
FROM (SELECT mid FROM valid GROUP BY mid HAVING min(log_date) = DATE '2024-03-08')
UNION ALL
SELECT 3, 'order_amount', CAST(sum(total_amount) AS DOUBLE) FROM kept WHERE create_date = DATE '2024-03-08'"""

_DAILY = """
days AS (SELECT log_date AS day FROM valid UNION SELECT create_date FROM kept),
firsts AS (SELECT mid, min(log_date) AS fd FROM valid GROUP BY mid),
daily AS (
  SELECT d.day,
    (SELECT count(*) FROM valid WHERE log_date = d.day) AS launches,
    (SELECT count(*) FROM dau WHERE log_date = d.day) AS dau,
    (SELECT count(*) FROM firsts WHERE fd = d.day) AS new_devices,
    (SELECT count(*) FROM kept WHERE create_date = d.day) AS orders,
    (SELECT sum(total_amount) FROM kept WHERE create_date = d.day) AS gmv
  FROM days d
)"""

DAILY_KPIS = _with(VALID_LAUNCHES, DAU_ROWS, USABLE_ORDERS, KEPT_ORDERS, _DAILY) + "SELECT * FROM daily"

DAY_OVER_DAY = _with(VALID_LAUNCHES, DAU_ROWS, USABLE_ORDERS, KEPT_ORDERS, _DAILY) + """,
long AS (
  SELECT day, 'dau' AS metric, CAST(dau AS DECIMAL(38,2)) AS v FROM daily
  UNION ALL SELECT day, 'order_amount', CAST(coalesce(gmv, 0) AS DECIMAL(38,2)) FROM daily
)
SELECT a.day, a.metric, CAST(a.v AS DOUBLE) AS value, CAST(b.v AS DOUBLE) AS previous,
  CASE WHEN b.v IS NULL OR b.v = 0 THEN NULL
       ELSE CAST(round((a.v - b.v) * 100 / b.v, 2) AS DOUBLE) END AS change_pct
FROM long a LEFT JOIN long b ON b.metric = a.metric AND b.day = a.day - INTERVAL 1 DAY"""

PARSE_ORDERS = _with(USABLE_ORDERS) + """
SELECT msg_offset, id, province_id, consignee, order_comment, consignee_tel, order_status, payment_way,
       user_id, img_url, total_amount, expire_time, delivery_address, create_time, operate_time,
       tracking_no, parent_order_id, out_trade_no, trade_body, create_date, create_hour
FROM usable"""

QUARANTINE_SUMMARY = """
SELECT 'log_lines' AS source, 'not_json_object' AS reason, count(*) AS rows
FROM log_lines WHERE try(json_type(body::JSON)) IS DISTINCT FROM 'OBJECT'
HAVING count(*) > 0
UNION ALL
SELECT 'startup_logs', CASE WHEN mid IS NULL THEN 'missing_mid' ELSE 'missing_ts' END, count(*)
FROM (SELECT DISTINCT msg_offset, mid, ts FROM startup_logs) WHERE mid IS NULL OR ts IS NULL
GROUP BY CASE WHEN mid IS NULL THEN 'missing_mid' ELSE 'missing_ts' END
UNION ALL
SELECT 'order_info', reason, count(*) FROM (
  SELECT CASE WHEN NOT coalesce(regexp_matches(create_time, """ + _ORDER_TIME + """), false) THEN 'bad_create_time'
              WHEN total_amount IS NOT NULL AND NOT regexp_matches(trim(total_amount), """ + _DECIMAL + """)
                THEN 'bad_amount' END AS reason
  FROM order_info) WHERE reason IS NOT NULL GROUP BY reason"""

SALE_DETAIL = SL + """
SELECT order_detail_id, order_id, user_id, sku_id, user_gender, user_age, user_level,
       order_price AS sku_price, sku_name, p_tm_id AS sku_tm_id, dt, sku_num,
       CAST(order_price * sku_num AS DECIMAL(38,2)) AS order_amount, province_id
FROM lines"""

_MATCHED_LINES = SL + f""",
matched AS (
  SELECT * FROM lines
  WHERE dt = DATE '2024-03-08'
    AND len(list_intersect({_tokens("sku_name")}, {_tokens("'red phone'")})) > 0
)"""

SALE_DETAIL_SEARCH = _MATCHED_LINES + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY order_detail_id) AS position, order_detail_id, sku_name,
         user_gender, user_age, sku_num, count(*) OVER () AS total
  FROM matched
) WHERE position BETWEEN 1 AND 20"""

AGE_BAND_SHARE = _MATCHED_LINES + """,
banded AS (
  SELECT CASE WHEN user_age < 20 THEN '<20' WHEN user_age < 30 THEN '20-29' ELSE '>=30' END AS band
  FROM matched WHERE user_age IS NOT NULL
),
bands AS (SELECT * FROM (VALUES ('<20'), ('20-29'), ('>=30')) t(band))
SELECT b.band, (SELECT count(*) FROM banded x WHERE x.band = b.band) AS lines,
  CASE WHEN (SELECT count(*) FROM banded) = 0 THEN NULL
       ELSE (SELECT count(*) FROM banded x WHERE x.band = b.band) * 100.0 / (SELECT count(*) FROM banded) END
    AS share_pct
FROM bands b"""

GENDER_SHARE = _MATCHED_LINES + """
SELECT user_gender, count(*) AS lines,
       count(*) * 100.0 / (SELECT count(*) FROM matched WHERE user_gender IS NOT NULL) AS share_pct
FROM matched WHERE user_gender IS NOT NULL GROUP BY 1"""

USER_SKU_DAILY = SL + """
SELECT user_id, sku_id, dt, any_value(user_gender) AS user_gender, any_value(user_age) AS user_age,
       any_value(user_level) AS user_level, any_value(p_spu_id) AS spu_id, any_value(p_sku_name) AS sku_name,
       any_value(p_tm_id) AS sku_tm_id,
       any_value(category1_id) AS sku_category1_id, any_value(category1_name) AS sku_category1_name,
       any_value(category2_id) AS sku_category2_id, any_value(category2_name) AS sku_category2_name,
       any_value(category3_id) AS sku_category3_id, any_value(category3_name) AS sku_category3_name,
       sum(sku_num) AS sku_num, count(DISTINCT order_id) AS order_count,
       CAST(sum(order_price * sku_num) AS DECIMAL(38,2)) AS order_amount
FROM lines GROUP BY user_id, sku_id, dt"""

SALES_BY_PROVINCE = SL + """
SELECT p.province_id, p.name, coalesce(sum(l.sku_num), 0) AS units,
       CAST(least(floor(coalesce(sum(l.sku_num), 0) / 100), 5) AS INTEGER) AS band
FROM provinces p LEFT JOIN lines l ON l.province_id = p.province_id GROUP BY p.province_id, p.name"""

GMV_BY_PROVINCE_DAY = OK + """
SELECT k.create_date, k.province_id, any_value(p.name) AS name, count(*) AS orders,
       CAST(sum(k.total_amount) AS DECIMAL(38,2)) AS gmv
FROM kept k LEFT JOIN provinces p ON p.province_id = k.province_id GROUP BY 1, 2"""

TOP_SKUS_BY_DAY = SL + """
SELECT dt, rank, sku_id, sku_name, units FROM (
  SELECT u.dt, u.sku_id, s.sku_name, u.units,
         CAST(row_number() OVER (PARTITION BY u.dt ORDER BY u.units DESC, u.sku_id) AS INTEGER) AS rank
  FROM (SELECT dt, sku_id, sum(sku_num) AS units FROM lines GROUP BY 1, 2) u
  LEFT JOIN sku_info s ON s.sku_id = u.sku_id
) WHERE rank <= 10"""

CATEGORY_SALES_DAILY = SL + """
SELECT dt, category1_id, sum(sku_num) AS units, CAST(sum(order_price * sku_num) AS DECIMAL(38,2)) AS amount,
       count(*) AS lines
FROM lines GROUP BY 1, 2"""

_DOCS = f"""
WITH d AS (SELECT *, {_tokens("favo2")} AS toks FROM student_docs),
q AS (SELECT list_distinct({_tokens("'球'")}) AS qt),
m AS (SELECT d.* FROM d, q WHERE class_id = '0621' AND len(list_intersect(toks, qt)) > 0)
"""

SEARCH_HIT_COUNT = _DOCS + "SELECT count(*) AS total FROM m"

SEARCH_MIN_AGE = _DOCS + "SELECT CAST(min(age) AS DOUBLE) AS min_age FROM m"

SEARCH_GENDER_TERMS = _DOCS + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, gender) AS INTEGER) AS rank, gender,
         count(*) AS doc_count
  FROM m WHERE gender IS NOT NULL GROUP BY gender
) WHERE rank <= 10"""

SEARCH_RANKED_PAGE = _DOCS + """,
terms AS (SELECT DISTINCT unnest(qt) AS t FROM q),
stats AS (SELECT count(*) AS n, avg(len(toks)) AS avg_len FROM d),
dfs AS (SELECT t, (SELECT count(*) FROM d WHERE list_contains(d.toks, terms.t)) AS df FROM terms),
scored AS (
  SELECT m.doc_id, m.class_id, m.name, m.favo2, m.age, m.gender,
    sum(ln(1 + (stats.n - dfs.df + 0.5) / (dfs.df + 0.5))
        * len(list_filter(m.toks, lambda x: x = dfs.t)) * 2.2
        / (len(list_filter(m.toks, lambda x: x = dfs.t)) + 1.2 * (0.25 + 0.75 * len(m.toks) / stats.avg_len)))
      AS score
  FROM m, dfs, stats GROUP BY ALL
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY score DESC, doc_id) AS rank, doc_id, score, class_id, name, favo2, age, gender
  FROM scored
) WHERE rank BETWEEN 1 AND 10"""

UPSERT_DOCUMENTS = """
SELECT doc_id, movie_name, write_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY write_seq DESC) AS rn
  FROM movie_writes WHERE doc_id IS NOT NULL
) WHERE rn = 1"""

_EVENTS = f"""
WITH ev AS (
  SELECT DISTINCT msg_offset, type, mid, uid, os, appid, area, evid, pgid, npgid, itemid, ts,
         {_DATE.format(ts="ts")} AS event_date, {_HOUR.format(ts="ts")} AS event_hour
  FROM event_logs WHERE ts IS NOT NULL
)
"""

EVENT_COUNTS_BY_TYPE = _EVENTS + """
SELECT event_date, evid, count(*) AS events, count(DISTINCT mid) AS devices FROM ev GROUP BY 1, 2"""

TOP_CLICKED_ITEMS = _EVENTS + """
SELECT * FROM (
  SELECT event_date, CAST(row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, itemid) AS INTEGER)
           AS rank, itemid, count(*) AS clicks
  FROM ev WHERE evid = 'clickItem' AND itemid IS NOT NULL GROUP BY event_date, itemid
) WHERE rank <= 10"""

PAGE_TRANSITIONS = _EVENTS + """
SELECT pgid, npgid, count(*) AS moves FROM ev WHERE pgid IS NOT NULL AND npgid IS NOT NULL GROUP BY 1, 2"""

DAU_TABLE = LD + "SELECT mid, uid, appid, area, os, ch, type, vs, ts, log_date, log_hour FROM dau"

HOURLY_FIRST_LAUNCHES = LD + "SELECT log_date, log_hour, count(*) AS dau FROM dau GROUP BY 1, 2"

ORDER_TABLE = OK + """
SELECT id, province_id, consignee, order_comment, consignee_tel, order_status, payment_way, user_id, img_url,
       total_amount, expire_time, delivery_address, create_time, operate_time, tracking_no, parent_order_id,
       out_trade_no, trade_body, create_date, create_hour
FROM kept"""

HOURLY_ORDER_VALUE = OK + """
SELECT create_date, create_hour, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS gmv
FROM kept GROUP BY 1, 2"""

_COLUMNS_BY_NAME = ",\n".join(
    f"    list_filter(after, lambda c: c.name = '{c}')[-1].value AS {c}"
    for c in [
        "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status", "payment_way",
        "user_id", "img_url", "total_amount", "expire_time", "delivery_address", "create_time", "operate_time",
        "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
    ]
)

_CAPTURED = """
WITH images AS (
  SELECT seq, generate_subscripts(rows, 1) - 1 AS row_index, unnest(rows).after AS after
  FROM change_entries
  WHERE entry_type = 'ROWDATA' AND db_name = 'shop' AND table_name = 'order_info' AND event_type = 'INSERT'
),
cols AS (
  SELECT seq, row_index,
""" + _COLUMNS_BY_NAME + """
  FROM images
),
usable AS (
  SELECT * EXCLUDE (total_amount, consignee_tel),
         CAST(trim(total_amount) AS DECIMAL(18,2)) AS total_amount,
         CASE WHEN consignee_tel IS NULL THEN NULL ELSE substr(consignee_tel, 1, 4) || '********' END
           AS consignee_tel,
         CAST(substr(create_time, 1, 10) AS DATE) AS create_date,
         substr(create_time, 12, 2) AS create_hour
  FROM cols
  WHERE regexp_matches(create_time, """ + _ORDER_TIME + """)
    AND (total_amount IS NULL OR regexp_matches(trim(total_amount), """ + _DECIMAL + """))
),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_index DESC) AS rn FROM usable
  ) WHERE rn = 1
)
"""

CAPTURED_ORDER_TABLE = _CAPTURED + """
SELECT id, province_id, consignee, order_comment, consignee_tel, order_status, payment_way, user_id, img_url,
       total_amount, expire_time, delivery_address, create_time, operate_time, tracking_no, parent_order_id,
       out_trade_no, trade_body, create_date, create_hour
FROM kept"""

HOURLY_EVENT_COUNTS = _EVENTS + """
SELECT event_date, event_hour, evid, count(*) AS events FROM ev GROUP BY 1, 2, 3"""

RAW_LAUNCHES = "SELECT msg_offset, mid, uid, appid, area, os, ch, type, vs, ts FROM startup_logs"

REALTIME_HOURS_RESPONSE = LD + """
SELECT
  (SELECT map_from_entries(list({'k': log_hour, 'v': CAST(n AS DOUBLE)} ORDER BY log_hour))
   FROM (SELECT log_hour, count(*) AS n FROM dau WHERE log_date = DATE '2024-03-08' GROUP BY 1)) AS today,
  (SELECT map_from_entries(list({'k': log_hour, 'v': CAST(n AS DOUBLE)} ORDER BY log_hour))
   FROM (SELECT log_hour, count(*) AS n FROM dau WHERE log_date = DATE '2024-03-07' GROUP BY 1)) AS yesterday"""

FUNNEL_BY_DAY = _with(USABLE_ORDERS, KEPT_ORDERS) + f""",
ev AS (
  SELECT DISTINCT msg_offset, uid, evid, {_DATE.format(ts="ts")} AS day
  FROM event_logs WHERE ts IS NOT NULL AND uid IS NOT NULL AND evid IN ('clickItem', 'addCart')
),
days AS (SELECT DISTINCT day, uid FROM ev UNION SELECT DISTINCT create_date, user_id FROM kept WHERE user_id IS NOT NULL),
flags AS (
  SELECT d.day, d.uid,
    EXISTS (SELECT 1 FROM ev WHERE ev.day = d.day AND ev.uid = d.uid AND evid = 'clickItem') AS c,
    EXISTS (SELECT 1 FROM ev WHERE ev.day = d.day AND ev.uid = d.uid AND evid = 'addCart') AS a,
    EXISTS (SELECT 1 FROM kept k WHERE k.create_date = d.day AND k.user_id = d.uid) AS o
  FROM days d
)
SELECT day, count(*) FILTER (WHERE c) AS clicked, count(*) FILTER (WHERE c AND a) AS carted,
       count(*) FILTER (WHERE c AND a AND o) AS ordered
FROM flags GROUP BY day"""

DAU_RETENTION = L + """,
active AS (SELECT DISTINCT mid, log_date FROM valid)
SELECT a.log_date, k.days_later, count(*) AS active,
       CASE WHEN a.log_date + k.days_later <= (SELECT max(log_date) FROM active) THEN count(b.mid) END AS retained,
       CASE WHEN a.log_date + k.days_later <= (SELECT max(log_date) FROM active) THEN count(b.mid) / count(*) END AS retention
FROM active a CROSS JOIN (VALUES (1), (7)) k(days_later)
LEFT JOIN active b ON b.mid = a.mid AND b.log_date = a.log_date + k.days_later
GROUP BY 1, 2"""

SESSIONS_PER_DEVICE = f"""
WITH {VALID_LAUNCHES},
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY mid, log_date ORDER BY ts, msg_offset) > 1800000, true) AS starts
  FROM valid
),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY mid, log_date ORDER BY ts, msg_offset) AS session FROM marked
),
sessions AS (
  SELECT mid, log_date, session, count(*) AS n, max(ts) - min(ts) AS span FROM numbered GROUP BY ALL
)
SELECT mid, log_date, count(*) AS sessions, CAST(sum(n) AS BIGINT) AS launches, max(span) AS longest_ms
FROM sessions GROUP BY mid, log_date"""

LAUNCH_DELAY_DAILY = f"""
WITH {VALID_LAUNCHES},
placed AS (
  SELECT log_date, a.arrived_ms - v.ts AS delay,
         row_number() OVER (PARTITION BY log_date ORDER BY a.arrived_ms - v.ts) AS place,
         count(*) OVER (PARTITION BY log_date) AS n
  FROM valid v JOIN launch_arrivals a USING (msg_offset)
)
SELECT log_date, count(*) AS launches, min(delay) FILTER (place * 100 >= n * 50) AS median_ms,
       min(delay) FILTER (place * 100 >= n * 95) AS p95_ms, max(delay) AS max_ms
FROM placed GROUP BY log_date"""

BOUGHT_TOGETHER = f"""
WITH {USABLE_ORDERS}, {KEPT_ORDERS},
sold AS (SELECT DISTINCT order_id, sku_id FROM order_detail WHERE order_id IN (SELECT id FROM kept)),
per_sku AS (SELECT sku_id, count(*) AS n FROM sold GROUP BY sku_id),
pairs AS (
  SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS n
  FROM sold a JOIN sold b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY ALL
)
SELECT sku_a, sku_b, p.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM sold) / (a.n * b.n) AS lift
FROM pairs p JOIN per_sku a ON a.sku_id = sku_a JOIN per_sku b ON b.sku_id = sku_b"""

NET_SALES_DAILY = f"""
WITH {USABLE_ORDERS}, {KEPT_ORDERS},
sold AS (
  SELECT k.create_date AS dt, d.sku_num, coalesce(d.order_price, 0) AS price,
         least(d.sku_num, coalesce((SELECT sum(refund_num) FROM order_refunds r
           WHERE r.order_detail_id = d.order_detail_id AND r.refund_status = 'done'), 0)) AS back
  FROM order_detail d JOIN kept k ON d.order_id = k.id
)
SELECT dt, CAST(sum(sku_num) AS BIGINT) AS units, CAST(sum(back) AS BIGINT) AS returned_units,
       sum(price * sku_num) AS gross_amount, sum(price * back) AS refund_amount,
       sum(price * sku_num) - sum(price * back) AS net_amount
FROM sold GROUP BY dt"""

GMV_BY_CHANNEL = f"""
WITH {USABLE_ORDERS}, {KEPT_ORDERS}, {VALID_LAUNCHES},
credited AS (
  SELECT k.id, k.create_date, k.total_amount, max((v.ts, v.msg_offset)) AS last
  FROM kept k LEFT JOIN valid v ON v.uid = k.user_id AND v.ts <= epoch_ms(CAST(k.create_time AS TIMESTAMP))
  GROUP BY ALL
)
SELECT create_date, v.ch, count(*) AS orders, sum(total_amount) AS gmv
FROM credited c LEFT JOIN valid v ON v.msg_offset = c.last[2] GROUP BY create_date, v.ch"""

COUPON_ALERTS = """
WITH coupons AS (
  SELECT DISTINCT msg_offset, mid, uid, ts FROM event_logs
  WHERE evid = 'coupon' AND mid IS NOT NULL AND uid IS NOT NULL AND ts IS NOT NULL
),
placed AS (SELECT *, (ts // 600000 - unnest(range(6))) * 600000 AS window_start FROM coupons)
SELECT mid, window_start, count(DISTINCT uid) AS users, count(*) AS coupons
FROM placed GROUP BY mid, window_start HAVING count(DISTINCT uid) >= 3"""


ORDER_MIRROR = """
WITH images AS (
  SELECT seq, event_type, generate_subscripts(rows, 1) AS row_index, unnest(rows).after AS after
  FROM change_entries
  WHERE entry_type = 'ROWDATA' AND db_name = 'shop' AND table_name = 'order_info'
    AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
cols AS (
  SELECT seq, event_type, row_index,
""" + _COLUMNS_BY_NAME + """
  FROM images
)
SELECT * EXCLUDE (seq, event_type, row_index) REPLACE (substr(consignee_tel, 1, 4) || '********' AS consignee_tel), seq
FROM (SELECT * FROM cols QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_index DESC) = 1)
WHERE event_type <> 'DELETE'"""

LATE_DAU_REPAIR = L.rstrip() + """, timed AS (
  SELECT v.*, coalesce(a.arrived_ms >= (v.log_date - DATE '1970-01-01' + 1) * 86400000 + 3600000, false) AS late
  FROM valid v LEFT JOIN (SELECT msg_offset, min(arrived_ms) AS arrived_ms FROM launch_arrivals GROUP BY 1) a USING (msg_offset)
)
SELECT log_date, count(DISTINCT mid) FILTER (WHERE NOT late) AS published_dau, count(*) FILTER (WHERE late) AS late_launches,
       count(DISTINCT mid) AS corrected_dau
FROM timed GROUP BY 1"""

SEEN_DEVICES_AUDIT = L + """
SELECT log_date, count(DISTINCT mid) AS seen, count(DISTINCT mid) AS stored, 0 AS missing, 0 AS unseen FROM valid GROUP BY 1"""

STREAM_SALE_DETAIL = OK + """
SELECT d.order_detail_id, d.order_id, d.sku_id, d.sku_num, CAST(d.order_price * d.sku_num AS DECIMAL(38,2)) AS order_amount,
       k.user_id, k.province_id, k.order_status, k.create_date AS dt, k.id IS NOT NULL AS matched
FROM order_detail d LEFT JOIN kept k ON k.id = d.order_id"""

TABLE_HISTORY = """
WITH images AS (
  SELECT seq, exec_ms, db_name, table_name, event_type, unnest(range(len(rows))) AS i, rows
  FROM change_entries
  WHERE entry_type = 'ROWDATA' AND event_type IN ('INSERT', 'UPDATE', 'DELETE') AND regexp_full_match(db_name || '.' || table_name, 'shop\\..*')
), changes AS (
  SELECT * EXCLUDE (rows, i), CAST(i AS INTEGER) AS row_index, list_filter(rows[i + 1].after, lambda x: x.name IS NOT NULL) AS c FROM images
), named AS (
  SELECT *, list_filter(c, lambda x, k: NOT list_contains(list_transform(c[k + 1:], lambda y: y.name), x.name)) AS last FROM changes
), dated AS (
  SELECT *, lead(exec_ms) OVER (PARTITION BY db_name, table_name, row_id ORDER BY seq, row_index) AS valid_to
  FROM (SELECT *, list_filter(last, lambda x: x.name = 'id')[1].value AS row_id FROM named) WHERE row_id IS NOT NULL
)
SELECT seq, row_index, db_name, table_name, row_id, exec_ms AS valid_from, valid_to,
       map_from_entries(list_transform(last, lambda x: (x.name, CASE WHEN x.name = 'consignee_tel' THEN substr(x.value, 1, 4) || '********' ELSE x.value END))) AS values
FROM dated WHERE event_type <> 'DELETE'"""

ROLLING_ACTIVE_DEVICES = L + """
SELECT d.log_date, count(DISTINCT v.mid) FILTER (WHERE v.log_date = d.log_date) AS dau,
       count(DISTINCT v.mid) FILTER (WHERE v.log_date > d.log_date - 7) AS active_7d, count(DISTINCT v.mid) AS active_30d
FROM (SELECT DISTINCT log_date FROM valid) d JOIN valid v ON v.log_date <= d.log_date AND v.log_date > d.log_date - 30
GROUP BY 1"""

# Exact; the query estimates these figures once there are over 16,384 devices.
DEVICE_TURNOVER = L + """
SELECT log_date, CAST(count(*) AS DOUBLE) AS devices, CAST(count(*) FILTER (WHERE now AND before) AS DOUBLE) AS kept,
       CAST(count(*) FILTER (WHERE now AND NOT before) AS DOUBLE) AS gained, CAST(count(*) FILTER (WHERE before AND NOT now) AS DOUBLE) AS lost
FROM (
  SELECT d.log_date, v.mid, bool_or(v.log_date > d.log_date - 7) AS now, bool_or(v.log_date <= d.log_date - 7) AS before
  FROM (SELECT DISTINCT log_date FROM valid) d JOIN valid v ON v.log_date <= d.log_date AND v.log_date > d.log_date - 14
  GROUP BY 1, 2
) GROUP BY 1"""

CATEGORY_LEVELS_DAILY = SL + " UNION ALL ".join(f"""
SELECT dt, {level} AS level, {category} AS category_id, CAST(sum(sku_num) AS BIGINT) AS sku_num, count(DISTINCT order_id) AS order_count,
       CAST(sum(order_price * sku_num) AS DECIMAL(38,2)) AS order_amount
FROM lines GROUP BY 1, 3""" for level, category in enumerate(["CAST(NULL AS VARCHAR)", "category1_id", "category2_id", "category3_id"]))

GMV_ALERTS = OK.rstrip() + """, hours AS (
  SELECT d.create_date, h.create_hour, coalesce(sum(k.total_amount), 0) AS gmv
  FROM (SELECT DISTINCT create_date FROM kept) d CROSS JOIN (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS create_hour FROM range(24) t(i)) h
  LEFT JOIN kept k ON k.create_date = d.create_date AND k.create_hour = h.create_hour GROUP BY 1, 2
), usual AS (
  SELECT a.create_date, a.create_hour, a.gmv, list_sort(list(b.gmv)) AS past
  FROM hours a JOIN hours b ON b.create_hour = a.create_hour AND b.create_date < a.create_date AND b.create_date >= a.create_date - 7
  GROUP BY 1, 2, 3 HAVING count(*) >= 3
)
SELECT create_date, create_hour, CAST(gmv AS DOUBLE) AS gmv, CAST(twice AS DOUBLE) / 2 AS usual
FROM (SELECT *, past[(len(past) + 1) // 2] + past[len(past) // 2 + 1] AS twice FROM usual)
WHERE gmv * 4 < twice OR gmv > twice"""

BUYER_PROFILES = _with(VALID_LAUNCHES, USABLE_ORDERS, KEPT_ORDERS, SALE_LINES) + """
SELECT u.user_id, (SELECT count(*) FROM kept k WHERE k.user_id = u.user_id) AS orders,
       CAST(coalesce((SELECT sum(total_amount) FROM kept k WHERE k.user_id = u.user_id), 0) AS DECIMAL(38,2)) AS spent,
       (SELECT max(create_date) FROM kept k WHERE k.user_id = u.user_id) AS last_order_date,
       f.category1_id AS top_category1_id, (SELECT count(*) FROM valid v WHERE v.uid = u.user_id) AS launches,
       (SELECT count(DISTINCT mid) FROM valid v WHERE v.uid = u.user_id) AS devices,
       (SELECT max(ts) FROM valid v WHERE v.uid = u.user_id) AS last_launch_ts
FROM user_info u LEFT JOIN (
  SELECT user_id, category1_id FROM lines WHERE category1_id IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sum(sku_num) DESC, category1_id) = 1
) f ON f.user_id = u.user_id"""

PRODUCT_CONVERSION = OK.rstrip() + """, clicks AS (
  SELECT uid, CAST(itemid AS VARCHAR) AS sku_id, min(ts) AS first_click FROM event_logs
  WHERE evid = 'clickItem' AND uid IS NOT NULL AND itemid IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
), buys AS (
  SELECT k.user_id, d.sku_id, epoch_ms(CAST(k.create_time AS TIMESTAMP)) AS at FROM kept k JOIN order_detail d ON d.order_id = k.id
)
SELECT sku_id, count(*) AS viewers, count(*) FILTER (WHERE bought) AS buyers, count(*) FILTER (WHERE bought) / count(*) AS rate
FROM (SELECT c.sku_id, EXISTS (SELECT 1 FROM buys b WHERE b.user_id = c.uid AND b.sku_id = c.sku_id AND b.at >= c.first_click) AS bought FROM clicks c)
GROUP BY 1"""


QUERIES: dict[str, str] = {
    "new_devices": NEW_DEVICES,
    "device_first_seen": DEVICE_FIRST_SEEN,
    "new_users": NEW_USERS,
    "launch_count": LAUNCH_COUNT,
    "cumulative_dau": CUMULATIVE_DAU,
    "hourly_active": HOURLY_ACTIVE,
    "daily_active_users": DAILY_ACTIVE_USERS,
    "dau_by_dimension": DAU_BY_DIMENSION,
    "dau_by_province": DAU_BY_PROVINCE,
    "parse_startup_logs": PARSE_STARTUP_LOGS,
    "first_arrival_dau": FIRST_ARRIVAL_DAU,
    "exclude_seen_as_of": EXCLUDE_SEEN_AS_OF,
    "exclude_seen_by_record_day": EXCLUDE_SEEN_BY_RECORD_DAY,
    "dedup_stage_counts": DEDUP_STAGE_COUNTS,
    "merge_seen_devices": MERGE_SEEN_DEVICES,
    "late_launches": LATE_LAUNCHES,
    "dau_total": DAU_TOTAL,
    "dau_by_hour": DAU_BY_HOUR,
    "gmv_total": GMV_TOTAL,
    "gmv_by_hour": GMV_BY_HOUR,
    "dau_hourly_comparison": DAU_HOURLY_COMPARISON,
    "gmv_hourly_comparison": GMV_HOURLY_COMPARISON,
    "realtime_totals": REALTIME_TOTALS,
    "daily_kpis": DAILY_KPIS,
    "day_over_day": DAY_OVER_DAY,
    "parse_orders": PARSE_ORDERS,
    "quarantine_summary": QUARANTINE_SUMMARY,
    "sale_detail": SALE_DETAIL,
    "sale_detail_search": SALE_DETAIL_SEARCH,
    "age_band_share": AGE_BAND_SHARE,
    "gender_share": GENDER_SHARE,
    "user_sku_daily": USER_SKU_DAILY,
    "sales_by_province": SALES_BY_PROVINCE,
    "gmv_by_province_day": GMV_BY_PROVINCE_DAY,
    "top_skus_by_day": TOP_SKUS_BY_DAY,
    "category_sales_daily": CATEGORY_SALES_DAILY,
    "search_hit_count": SEARCH_HIT_COUNT,
    "search_min_age": SEARCH_MIN_AGE,
    "search_gender_terms": SEARCH_GENDER_TERMS,
    "search_ranked_page": SEARCH_RANKED_PAGE,
    "upsert_documents": UPSERT_DOCUMENTS,
    "event_counts_by_type": EVENT_COUNTS_BY_TYPE,
    "top_clicked_items": TOP_CLICKED_ITEMS,
    "page_transitions": PAGE_TRANSITIONS,
    "dau_stream": DAU_TABLE,
    "dau_backfill": DAU_TABLE,
    "upsert_dau": DAU_TABLE,
    "stream_hourly_dau": HOURLY_FIRST_LAUNCHES,
    "gmv_stream": ORDER_TABLE,
    "stream_hourly_gmv": HOURLY_ORDER_VALUE,
    "change_feed_to_orders": CAPTURED_ORDER_TABLE,
    "stream_new_devices": NEW_DEVICES,
    "stream_event_counts": HOURLY_EVENT_COUNTS,
    "tap_messages": RAW_LAUNCHES,
    "dau_rows": DAU_TABLE,
    "change_feed_orders": CAPTURED_ORDER_TABLE,
    "dau_retention": DAU_RETENTION,
    "funnel_by_day": FUNNEL_BY_DAY,
    "dau_first_batch_rule": DAU_FIRST_BATCH_RULE,
    "realtime_hours_response": REALTIME_HOURS_RESPONSE,
    "sessions_per_device": SESSIONS_PER_DEVICE,
    "launch_delay_daily": LAUNCH_DELAY_DAILY,
    "bought_together": BOUGHT_TOGETHER,
    "net_sales_daily": NET_SALES_DAILY,
    "gmv_by_channel": GMV_BY_CHANNEL,
    "coupon_alerts": COUPON_ALERTS,
    "order_mirror": ORDER_MIRROR,
    "late_dau_repair": LATE_DAU_REPAIR,
    "seen_devices_audit": SEEN_DEVICES_AUDIT,
    "stream_sale_detail": STREAM_SALE_DETAIL,
    "table_history": TABLE_HISTORY,
    "rolling_active_devices": ROLLING_ACTIVE_DEVICES,
    "device_turnover": DEVICE_TURNOVER,
    "category_levels_daily": CATEGORY_LEVELS_DAILY,
    "gmv_alerts": GMV_ALERTS,
    "buyer_profiles": BUYER_PROFILES,
    "product_conversion": PRODUCT_CONVERSION,
}
