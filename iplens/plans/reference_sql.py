"""Reference SQL for the standard reports, written for DuckDB.

Each constant states, in plain SQL over the standard tables registered as
views under their own names, what one report in :mod:`iplens.plans.standard`
returns.  The tests run both and compare.  The SQL is deliberately written
the direct way (correlated ``EXISTS`` for coverage, literal split rules for
directory names) rather than the way the Spark jobs are planned, so the two
do not share mistakes.
"""

from __future__ import annotations


def _split(expr: str, delim: str) -> str:
    """Split keeping inner empties and dropping trailing ones; '' gives ['']."""
    return (
        f"(CASE WHEN {expr} IS NULL THEN NULL WHEN {expr} = '' THEN [''] "
        f"WHEN rtrim({expr}, '{delim}') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({expr}, '{delim}'), '{delim}') END)"
    )


def _in_month(col: str, year: str = "2018", month: str = "07") -> str:
    parts = _split(col, "_")
    return f"(len({parts}) >= 2 AND {parts}[1] = '{year}' AND {parts}[2] = '{month}')"


_RANGE_LINES = f"""
range_fields AS (
  SELECT value, {_split('value', ',')} AS p,
         regexp_extract_all(value, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS csv
  FROM ip_range_lines),
range_checked AS (
  SELECT value, p, csv,
         coalesce(len(p) >= 2 AND regexp_full_match(p[1], '[+-]?[0-9]+')
                  AND regexp_full_match(p[2], '[+-]?[0-9]+')
                  AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL, false) AS ok
  FROM range_fields),
ranges AS (
  SELECT TRY_CAST(p[1] AS BIGINT) AS ip_from, TRY_CAST(p[2] AS BIGINT) AS ip_to,
         CASE WHEN len(csv) < 4 THEN NULL
              WHEN starts_with(csv[4], '"') AND ends_with(csv[4], '"') AND length(csv[4]) >= 2
                THEN replace(csv[4][2:-2], '""', '"')
              ELSE csv[4] END AS region_name
  FROM range_checked WHERE ok)"""

_MONTH_VIEWS = f"""
month_views AS (SELECT * FROM page_views WHERE {_in_month('log_dir')})"""

_VIEW_FLAGS = """
ip_views AS (SELECT ip, count(*) AS views FROM month_views GROUP BY ip),
ip_flags AS (
  SELECT v.ip, v.views,
         EXISTS (SELECT 1 FROM ranges r WHERE v.ip BETWEEN r.ip_from AND r.ip_to) AS covered
  FROM ip_views v)"""

_TOTALS = """
  sum(views)::BIGINT AS total_rows,
  coalesce(sum(views) FILTER (WHERE covered), 0)::BIGINT AS covered_rows,
  count(*) FILTER (WHERE NOT covered AND ip IS NOT NULL)::BIGINT AS unknown_ips,
  CASE WHEN coalesce(sum(views), 0) = 0 THEN NULL
       ELSE 100.0 * coalesce(sum(views) FILTER (WHERE covered), 0)::DOUBLE / sum(views)::DOUBLE END AS coverage_pct"""

MONTHLY_COVERAGE_SQL = f"""
WITH {_RANGE_LINES}, {_MONTH_VIEWS}, {_VIEW_FLAGS}
SELECT {_TOTALS} FROM ip_flags"""

MONTHLY_UNKNOWN_IPS_SQL = f"""
WITH {_RANGE_LINES}, {_MONTH_VIEWS}, {_VIEW_FLAGS}
SELECT ip FROM ip_flags WHERE NOT covered AND ip IS NOT NULL"""

WHOLE_LOG_COVERAGE_SQL = f"""
WITH {_RANGE_LINES},
month_views AS (SELECT * FROM page_views), {_VIEW_FLAGS}
SELECT {_TOTALS} FROM ip_flags"""

COVERAGE_BY_DIRECTORY_SQL = f"""
WITH {_RANGE_LINES},
d AS (SELECT log_dir, ip, count(*) AS views FROM page_views GROUP BY log_dir, ip),
ip_flags AS (SELECT d.*, EXISTS (SELECT 1 FROM ranges r WHERE d.ip BETWEEN r.ip_from AND r.ip_to) AS covered FROM d)
SELECT log_dir, {_TOTALS} FROM ip_flags GROUP BY log_dir"""

COVERAGE_BY_NAMED_MONTH_SQL = f"""
WITH {_RANGE_LINES},
named AS (SELECT {_split('log_dir', '_')} AS p, ip FROM page_views),
d AS (SELECT p[1] AS year_part, p[2] AS month_part, ip, count(*) AS views FROM named WHERE len(p) >= 2
      GROUP BY 1, 2, 3),
ip_flags AS (SELECT d.*, EXISTS (SELECT 1 FROM ranges r WHERE d.ip BETWEEN r.ip_from AND r.ip_to) AS covered FROM d)
SELECT year_part, month_part, {_TOTALS} FROM ip_flags GROUP BY year_part, month_part"""

COVERED_IP_VIEWS_SQL = f"""
WITH {_RANGE_LINES}, {_MONTH_VIEWS}, {_VIEW_FLAGS}
SELECT ip, views FROM ip_flags WHERE covered"""

MONTHLY_IP_VIEWS_SQL = f"""
WITH {_MONTH_VIEWS}
SELECT ip, count(*) AS views FROM month_views GROUP BY ip"""

TOP_IPS_SQL = f"""
WITH {_MONTH_VIEWS},
c AS (SELECT ip, count(*) AS views FROM month_views WHERE ip IS NOT NULL GROUP BY ip),
t AS (SELECT count(*) AS n FROM month_views)
SELECT CAST(row_number() OVER (ORDER BY views DESC, ip ASC) AS INTEGER) AS rank, ip, views,
       views::DOUBLE / (SELECT n FROM t)::DOUBLE AS share
FROM c ORDER BY views DESC, ip ASC LIMIT 20"""

TOP_UNKNOWN_IPS_SQL = f"""
WITH {_RANGE_LINES}, {_MONTH_VIEWS}, {_VIEW_FLAGS}
SELECT CAST(row_number() OVER (ORDER BY views DESC, ip ASC) AS INTEGER) AS rank, ip, views
FROM ip_flags WHERE NOT covered AND ip IS NOT NULL ORDER BY views DESC, ip ASC LIMIT 100"""

UNKNOWN_BLOCKS_SQL = f"""
WITH {_RANGE_LINES}, {_MONTH_VIEWS}, {_VIEW_FLAGS}
SELECT (ip // 256) * 256 AS block_start, count(*)::BIGINT AS unknown_ips, sum(views)::BIGINT AS views
FROM ip_flags WHERE NOT covered AND ip IS NOT NULL GROUP BY 1"""

VIEWS_BY_RANGE_REGION_SQL = f"""
WITH {_RANGE_LINES}, {_MONTH_VIEWS},
ip_views AS (SELECT ip, count(*) AS views FROM month_views GROUP BY ip),
ranked AS (
  SELECT v.ip, r.region_name,
         row_number() OVER (PARTITION BY v.ip ORDER BY r.ip_from DESC, r.ip_to ASC, r.region_name ASC NULLS LAST) AS k
  FROM ip_views v JOIN ranges r ON v.ip BETWEEN r.ip_from AND r.ip_to),
placed AS (
  SELECT v.ip, v.views, b.region_name FROM ip_views v LEFT JOIN (SELECT * FROM ranked WHERE k = 1) b ON v.ip = b.ip)
SELECT region_name, sum(views)::BIGINT AS views, count(ip)::BIGINT AS distinct_ips FROM placed GROUP BY region_name"""

NEAREST_RANGES_SQL = f"""
WITH {_RANGE_LINES}, {_MONTH_VIEWS}, {_VIEW_FLAGS},
u AS (SELECT ip FROM ip_flags WHERE NOT covered AND ip IS NOT NULL),
ok AS (SELECT * FROM ranges WHERE ip_from <= ip_to),
n AS (
  SELECT u.ip,
         (SELECT max(ip_to) FROM ok WHERE ok.ip_to < u.ip) AS below_to,
         (SELECT min(ip_from) FROM ok WHERE ok.ip_from > u.ip) AS above_from
  FROM u)
SELECT ip, below_to, above_from, ip - below_to AS gap_below, above_from - ip AS gap_above FROM n"""

MONTH_DIRECTORIES_SQL = f"""
WITH {_MONTH_VIEWS}
SELECT log_dir, count(*) AS n_rows FROM month_views GROUP BY log_dir"""

MONTH_ROWS_SQL = f"""
WITH {_MONTH_VIEWS}
SELECT view_id, log_dir, view_time, ip, guid, url, referrer, user_agent, duration_ms FROM month_views"""

PREVIEW_SQL = f"""
WITH {_MONTH_VIEWS},
f AS (SELECT * FROM month_views ORDER BY view_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY view_id) AS INTEGER) AS pos, view_id, log_dir, ip,
       CASE WHEN length(url) > 100 THEN substr(url, 1, 97) || '...' ELSE url END AS url
FROM f"""

VALID_RANGES_SQL = f"""
WITH {_RANGE_LINES}
SELECT ip_from, ip_to FROM ranges"""

RANGE_REJECTS_SQL = f"""
WITH {_RANGE_LINES}
SELECT value FROM range_checked WHERE NOT ok"""

MERGED_RANGES_SQL = f"""
WITH {_RANGE_LINES},
ok AS (SELECT ip_from, ip_to FROM ranges WHERE ip_from <= ip_to),
o AS (SELECT ip_from, ip_to,
             max(ip_to) OVER (ORDER BY ip_from, ip_to ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM ok),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR ip_from::HUGEINT > reach::HUGEINT + 1 THEN 1 ELSE 0 END)
                  OVER (ORDER BY ip_from, ip_to ROWS UNBOUNDED PRECEDING) AS grp FROM o)
SELECT min(ip_from) AS ip_from, max(ip_to) AS ip_to, count(*)::BIGINT AS n_ranges FROM g GROUP BY grp"""

RANGE_OVERLAPS_SQL = f"""
WITH {_RANGE_LINES},
d AS (SELECT DISTINCT ip_from, ip_to FROM ranges WHERE ip_from <= ip_to)
SELECT a.ip_from AS a_from, a.ip_to AS a_to, b.ip_from AS b_from, b.ip_to AS b_to,
       least(a.ip_to, b.ip_to) - greatest(a.ip_from, b.ip_from) + 1 AS shared
FROM d a JOIN d b
  ON (a.ip_from < b.ip_from OR (a.ip_from = b.ip_from AND a.ip_to < b.ip_to))
 AND greatest(a.ip_from, b.ip_from) <= least(a.ip_to, b.ip_to)"""

_IPV4 = f"""
ip_parts AS (SELECT ip, {_split('ip', '.')} AS p FROM ({{source}})),
ip_encoded AS (
  SELECT ip, p,
         CASE WHEN p IS NULL OR len(p) = 0 THEN NULL
              WHEN NOT list_bool_and(list_transform(p, lambda x: regexp_full_match(x, '[0-9]+')
                     AND coalesce(TRY_CAST(x AS HUGEINT) <= 2147483647, false))) THEN NULL
              ELSE list_reduce(p, lambda acc, x, i:
                     trunc(acc::DOUBLE + TRY_CAST(x AS DOUBLE) * pow(256.0, 4 - i))::BIGINT, 0::BIGINT)
         END AS ip_long,
         CASE WHEN len(p) = 4
                   AND list_bool_and(list_transform(p, lambda x: regexp_full_match(x, '[0-9]{{1,3}}')))
                   AND list_max(list_transform(p, lambda x: TRY_CAST(x AS BIGINT))) <= 255
              THEN TRY_CAST(p[1] AS BIGINT) * 16777216 + TRY_CAST(p[2] AS BIGINT) * 65536
                   + TRY_CAST(p[3] AS BIGINT) * 256 + TRY_CAST(p[4] AS BIGINT)
         END AS ip_long_strict
  FROM ip_parts)"""

ENCODE_IPV4_SQL = f"""
WITH {_IPV4.replace("{source}", "SELECT DISTINCT ip FROM dsp_log WHERE ip IS NOT NULL")}
SELECT ip, ip_long FROM ip_encoded"""

ENCODE_IPV4_STRICT_SQL = f"""
WITH {_IPV4.replace("{source}", "SELECT DISTINCT ip FROM dsp_log WHERE ip IS NOT NULL")}
SELECT ip, ip_long_strict AS ip_long FROM ip_encoded"""

CITY_REGION_SQL = f"""
WITH l AS (SELECT DISTINCT location FROM dsp_log WHERE location IS NOT NULL),
s AS (SELECT location, {_split('location', ',')} AS p FROM l)
SELECT location, CAST(len(p) AS INTEGER) AS n_parts, p[1] AS city_name,
       CASE WHEN len(p) > 2 THEN p[2] ELSE p[1] END AS region_name
FROM s"""

_AD_COLUMNS = "ip, src, location, log_dir, event_time, request_id, campaign_id, bid_price, device"


def _ad_rows(source: str, columns: str = _AD_COLUMNS) -> str:
    """CTEs from raw ad rows to the capped rows and the resolved keys."""
    return f"""
distinct_rows AS (SELECT DISTINCT {columns} FROM ({source})),
{_IPV4.replace("{source}", "SELECT DISTINCT ip FROM distinct_rows WHERE ip IS NOT NULL")},
checked AS (
  SELECT d.*, e.ip_long,
         CASE WHEN d.ip IS NULL THEN 'null_ip'
              WHEN d.location IS NULL THEN 'null_location'
              WHEN len({_split('d.location', ',')}) = 1 THEN 'one_part_location'
              WHEN d.ip = '' THEN 'empty_ip'
              WHEN e.ip_long IS NULL THEN 'bad_ip'
              WHEN e.ip_long BETWEEN 167772160 AND 184549375 OR e.ip_long BETWEEN 2886729728 AND 2887778303
                   OR e.ip_long BETWEEN 3232235520 AND 3232301055 THEN 'private_ip'
              ELSE 'valid' END AS reason
  FROM distinct_rows d LEFT JOIN ip_encoded e ON d.ip = e.ip),
valid AS (SELECT * EXCLUDE (reason) FROM checked WHERE reason = 'valid'),
ip_counts AS (SELECT ip, count(*) AS n_rows FROM valid GROUP BY ip),
capped AS (SELECT v.*, c.n_rows FROM valid v JOIN ip_counts c ON v.ip = c.ip WHERE c.n_rows <= 2),
placed AS (
  SELECT ip, p[1] AS city_name, CASE WHEN len(p) > 2 THEN p[2] ELSE p[1] END AS region_name
  FROM (SELECT ip, {_split('location', ',')} AS p FROM capped)
  WHERE len(p) > 0),
keys AS (
  SELECT ip, region_name, min(city_name) AS city_name, count(*) AS n_rows,
         count(DISTINCT city_name) AS n_cities, list_sort(list_distinct(list(city_name))) AS cities
  FROM placed WHERE region_name <> '' GROUP BY ip, region_name)"""


_MONTH_ADS = f"SELECT * FROM dsp_log WHERE {_in_month('log_dir')}"

DISTINCT_AD_ROWS_SQL = f"""
WITH {_ad_rows(_MONTH_ADS)}
SELECT * FROM distinct_rows"""

VALID_AD_ROWS_SQL = f"""
WITH {_ad_rows(_MONTH_ADS)}
SELECT {_AD_COLUMNS}, ip_long FROM valid"""

AD_REJECTS_SQL = f"""
WITH {_ad_rows(_MONTH_ADS)}
SELECT reason, count(*) AS n_rows FROM checked GROUP BY reason"""

DECODED_BINARY_SQL = """
SELECT decode(ip) AS ip, decode(src) AS src, decode(location) AS location,
       event_time, decode(request_id) AS request_id
FROM dsp_day_binary"""

AD_IP_COUNTS_SQL = f"""
WITH {_ad_rows(_MONTH_ADS)}
SELECT ip, n_rows FROM ip_counts"""

NOISY_IPS_SQL = f"""
WITH {_ad_rows(_MONTH_ADS)}
SELECT ip, n_rows FROM ip_counts WHERE n_rows > 2"""

ONCE_SEEN_IPS_SQL = f"""
WITH {_ad_rows(_MONTH_ADS)}
SELECT ip FROM ip_counts WHERE n_rows = 1"""

CAPPED_AD_ROWS_SQL = f"""
WITH {_ad_rows(_MONTH_ADS)}
SELECT {_AD_COLUMNS}, ip_long, n_rows FROM capped"""

RESOLVED_KEYS_SQL = f"""
WITH {_ad_rows(_MONTH_ADS)}
SELECT ip, region_name, city_name, n_rows, n_cities, n_rows > 1 AS is_conflict, n_cities > 1 AS cities_differ
FROM keys"""

CONFLICTS_SQL = f"""
WITH {_ad_rows(_MONTH_ADS)}
SELECT ip, region_name, n_rows, cities FROM keys WHERE n_rows > 1"""

KEY_TOTALS_SQL = f"""
WITH {_ad_rows(_MONTH_ADS)}
SELECT count(*) AS keys, count(*) FILTER (WHERE n_rows > 1) AS conflicts,
       count(*) FILTER (WHERE n_rows = 1) AS output_rows,
       (SELECT count(*) FROM ip_counts WHERE n_rows > 2) AS noisy_ips
FROM keys"""

LOCATION_TABLE_SQL = f"""
WITH {_ad_rows(_MONTH_ADS)}
SELECT ip, city_name, region_name FROM keys WHERE n_rows = 1"""

LOCATION_TABLE_CITY_DIFFERS_SQL = f"""
WITH {_ad_rows(_MONTH_ADS)}
SELECT ip, city_name, region_name FROM keys WHERE n_cities = 1"""

_BINARY_COLUMNS = "ip, src, location, event_time, request_id"

BINARY_DAY_LOCATION_TABLE_SQL = f"""
WITH {_ad_rows(DECODED_BINARY_SQL, _BINARY_COLUMNS)}
SELECT ip, city_name, region_name FROM keys WHERE n_rows = 1"""


def _month_table_cte(name: str, month: str) -> str:
    return f"""{name} AS (
  WITH {_ad_rows(f"SELECT * FROM dsp_log WHERE {_in_month('log_dir', month=month)}")}
  SELECT ip, city_name, region_name FROM keys WHERE n_rows = 1)"""


LOCATION_CHANGES_SQL = f"""
WITH {_month_table_cte('old_t', '07')}, {_month_table_cte('new_t', '08')}
SELECT coalesce(o.ip, n.ip) AS ip, coalesce(o.region_name, n.region_name) AS region_name,
       CASE WHEN o.ip IS NULL THEN 'added' WHEN n.ip IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.city_name AS old_city, n.city_name AS new_city
FROM old_t o FULL OUTER JOIN new_t n ON o.ip = n.ip AND o.region_name = n.region_name
WHERE o.ip IS NULL OR n.ip IS NULL OR o.city_name IS DISTINCT FROM n.city_name"""

AD_COVERAGE_SQL = f"""
WITH {_RANGE_LINES}, {_ad_rows(_MONTH_ADS)},
per_ip AS (SELECT ip, ip_long, count(*) AS views FROM valid GROUP BY ip, ip_long),
f AS (SELECT p.*, EXISTS (SELECT 1 FROM ranges r WHERE p.ip_long BETWEEN r.ip_from AND r.ip_to) AS covered
      FROM per_ip p)
SELECT sum(views)::BIGINT AS total_rows,
       coalesce(sum(views) FILTER (WHERE covered), 0)::BIGINT AS covered_rows,
       count(*)::BIGINT AS distinct_ips,
       count(*) FILTER (WHERE NOT covered)::BIGINT AS unknown_ips,
       CASE WHEN coalesce(sum(views), 0) = 0 THEN NULL
            ELSE 100.0 * coalesce(sum(views) FILTER (WHERE covered), 0)::DOUBLE / sum(views)::DOUBLE END
         AS coverage_pct
FROM f"""

LOCATION_RANGE_AGREEMENT_SQL = f"""
WITH {_RANGE_LINES}, {_ad_rows(_MONTH_ADS)},
t AS (SELECT k.ip, k.region_name, e.ip_long FROM keys k LEFT JOIN ip_encoded e ON k.ip = e.ip WHERE k.n_rows = 1),
ranked AS (
  SELECT t.ip, t.region_name, r.region_name AS range_region,
         row_number() OVER (PARTITION BY t.ip, t.region_name
                            ORDER BY r.ip_from DESC, r.ip_to ASC, r.region_name ASC NULLS LAST) AS k
  FROM t JOIN ranges r ON t.ip_long BETWEEN r.ip_from AND r.ip_to),
b AS (SELECT t.ip, t.region_name, x.k IS NOT NULL AS in_range, x.range_region
      FROM t LEFT JOIN (SELECT * FROM ranked WHERE k = 1) x ON t.ip = x.ip AND t.region_name = x.region_name)
SELECT region_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE in_range)::BIGINT AS in_range_rows,
       count(*) FILTER (WHERE range_region = region_name)::BIGINT AS agree_rows
FROM b GROUP BY region_name"""

_TOKENS = f"""
toks AS (
  SELECT file_name, line_no, unnest(p) AS token, unnest(generate_series(1, len(p))) AS pos
  FROM (SELECT file_name, line_no, {_split('value', ' ')} AS p FROM text_lines))"""

WORD_COUNT_SQL = f"""
WITH {_TOKENS}
SELECT token AS word, count(*) AS n FROM toks GROUP BY token"""

VOCABULARY_SQL = f"""
WITH {_TOKENS}
SELECT count(*)::BIGINT AS tokens, count(DISTINCT token)::BIGINT AS vocabulary FROM toks"""

LINE_STATS_SQL = """
SELECT count(*)::BIGINT AS lines, count(*) FILTER (WHERE contains(value, 'a'))::BIGINT AS lines_with_a,
       count(*) FILTER (WHERE contains(value, 'b'))::BIGINT AS lines_with_b
FROM text_lines"""

LINE_STATS_BY_FILE_SQL = """
SELECT file_name, count(*)::BIGINT AS lines, count(*) FILTER (WHERE contains(value, 'a'))::BIGINT AS lines_with_a,
       count(*) FILTER (WHERE contains(value, 'b'))::BIGINT AS lines_with_b
FROM text_lines GROUP BY file_name"""

LINES_CONTAINING_SQL = """
SELECT file_name, line_no, value FROM text_lines WHERE contains(value, 'của')"""

TOKENS_SQL = f"""
WITH {_TOKENS}
SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, token FROM toks"""

WORD_COUNT_BY_FILE_SQL = f"""
WITH {_TOKENS}
SELECT file_name, token AS word, count(*) AS n FROM toks GROUP BY file_name, token"""

TOP_WORDS_SQL = f"""
WITH {_TOKENS},
c AS (SELECT token AS word, count(*) AS n FROM toks GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word ASC LIMIT 50"""

UNKNOWN_IP_VIEWS_SQL = f"""
WITH {_RANGE_LINES}, {_MONTH_VIEWS}, {_VIEW_FLAGS}
SELECT ip, views FROM ip_flags WHERE NOT covered AND ip IS NOT NULL"""

DAILY_VIEWS_SQL = """
SELECT CAST(timezone('UTC', view_time) AS DATE) AS day, count(*)::BIGINT AS views,
       count(DISTINCT ip)::BIGINT AS distinct_ips
FROM page_views WHERE view_time IS NOT NULL GROUP BY 1"""

ALL_DISTINCT_AD_ROWS_SQL = """
SELECT DISTINCT ip, src, location, log_dir, event_time, request_id, campaign_id, bid_price, device FROM dsp_log"""

_MONTH_AD_ROWS = f"""
month_ads AS (SELECT * FROM dsp_log WHERE {_in_month('log_dir')})"""

PROJECTED_IPS_SQL = f"""
WITH {_MONTH_VIEWS}, {_MONTH_AD_ROWS}
SELECT ip, NULL::VARCHAR AS ip_text FROM month_views
UNION ALL
SELECT NULL::BIGINT AS ip, ip AS ip_text FROM month_ads"""

NONEMPTY_IP_ADS_SQL = f"""
WITH {_MONTH_AD_ROWS}
SELECT * FROM month_ads WHERE ip IS NOT NULL AND ip <> ''"""

LOCATION_PARTS_ADS_SQL = f"""
WITH {_MONTH_AD_ROWS}
SELECT * FROM month_ads WHERE len({_split('location', ',')}) <> 1"""

PUBLIC_IP_ADS_SQL = f"""
WITH {_MONTH_AD_ROWS},
{_IPV4.replace("{source}", "SELECT DISTINCT ip FROM month_ads WHERE ip IS NOT NULL")}
SELECT a.*, e.ip_long FROM month_ads a JOIN ip_encoded e ON a.ip = e.ip
WHERE e.ip_long IS NOT NULL AND NOT (e.ip_long BETWEEN 167772160 AND 184549375
  OR e.ip_long BETWEEN 2886729728 AND 2887778303 OR e.ip_long BETWEEN 3232235520 AND 3232301055)"""

MULTIPLICITY_SQL = f"""
WITH {_ad_rows(_MONTH_ADS)}
SELECT ip, location, request_id, CASE WHEN n_rows = 1 THEN 'once' ELSE 'twice' END AS multiplicity FROM capped"""

COVERED_IPS_SQL = f"""
WITH {_RANGE_LINES}, {_MONTH_VIEWS}, {_VIEW_FLAGS}
SELECT ip FROM ip_flags WHERE covered"""

ROWS_WITH_KEY_COUNT_SQL = f"""
WITH {_ad_rows(_MONTH_ADS)}
SELECT v.*, c.n_rows FROM valid v JOIN ip_counts c ON v.ip = c.ip"""

ROW_COUNTS_SQL = f"""
WITH {_MONTH_VIEWS}
SELECT count(*) AS rows, count(ip)::BIGINT AS rows_with_ip FROM month_views"""

DISTINCT_VIEW_IPS_SQL = f"""
WITH {_MONTH_VIEWS}
SELECT DISTINCT ip FROM month_views"""

SQL_IP_COUNTS_SQL = f"""
WITH {_ad_rows(_MONTH_ADS)}
SELECT ip, count(ip) AS count FROM valid GROUP BY ip"""

DISTINCT_KEY_TOTALS_SQL = f"""
WITH {_RANGE_LINES}, {_MONTH_VIEWS}, {_VIEW_FLAGS}, {_ad_rows(_MONTH_ADS)}, {_TOKENS}
SELECT (SELECT count(DISTINCT token) FROM toks) AS words,
       (SELECT count(*) FROM ip_flags WHERE NOT covered AND ip IS NOT NULL) AS unknown_ips,
       (SELECT count(*) FROM keys) AS location_keys"""

LOCATION_CLASSES_SQL = f"""
WITH {_ad_rows(_MONTH_ADS)}
SELECT pl.ip, pl.city_name, pl.region_name, c.n_rows AS seen
FROM placed pl JOIN ip_counts c ON pl.ip = c.ip
WHERE pl.region_name <> ''"""

LOCATION_TABLE_REACH_SQL = f"""
WITH {_MONTH_VIEWS}, {_ad_rows(_MONTH_ADS)},
located AS (SELECT DISTINCT e.ip_long FROM keys k JOIN ip_encoded e ON k.ip = e.ip WHERE k.n_rows = 1),
c AS (SELECT ip, count(*) AS views FROM month_views GROUP BY ip),
f AS (SELECT c.*, l.ip_long IS NOT NULL AS hit FROM c LEFT JOIN located l ON c.ip = l.ip_long)
SELECT coalesce(sum(views), 0)::BIGINT AS total_rows,
       coalesce(sum(views) FILTER (WHERE hit), 0)::BIGINT AS placed_rows,
       count(ip)::BIGINT AS distinct_ips, count(*) FILTER (WHERE hit)::BIGINT AS placed_ips,
       CASE WHEN coalesce(sum(views), 0) = 0 THEN NULL
            ELSE 100.0 * coalesce(sum(views) FILTER (WHERE hit), 0)::DOUBLE / sum(views)::DOUBLE END AS placed_pct
FROM f"""

LATE_ROWS_BY_DIR_SQL = """
WITH d AS (
  SELECT log_dir, view_time,
         CASE WHEN regexp_full_match(log_dir, '[0-9]{4}_[0-9]{2}_[0-9]{2}')
              THEN CAST(try_strptime(log_dir, '%Y_%m_%d') AS DATE) END AS dir_date
  FROM page_views),
l AS (SELECT log_dir, dir_date, view_time,
             date_diff('day', CAST(timezone('UTC', view_time) AS DATE), dir_date) AS late FROM d)
SELECT log_dir, count(*)::BIGINT AS rows, count(view_time)::BIGINT AS timed_rows,
       CASE WHEN any_value(dir_date) IS NOT NULL THEN count(*) FILTER (WHERE late > 0) END::BIGINT AS late_rows,
       CASE WHEN any_value(dir_date) IS NOT NULL THEN coalesce(max(late) FILTER (WHERE late > 0), 0) END::INTEGER
         AS max_late_days
FROM l GROUP BY log_dir"""

UNKNOWN_AD_IPS_BY_SOURCE_SQL = f"""
WITH {_RANGE_LINES}, {_ad_rows(_MONTH_ADS)},
f AS (SELECT v.src, v.ip, EXISTS (SELECT 1 FROM ranges r WHERE v.ip_long BETWEEN r.ip_from AND r.ip_to) AS covered
      FROM valid v)
SELECT src, count(*)::BIGINT AS rows, count(*) FILTER (WHERE NOT covered)::BIGINT AS unknown_rows,
       count(DISTINCT ip) FILTER (WHERE NOT covered)::BIGINT AS unknown_ips
FROM f GROUP BY src"""

VISITOR_SESSIONS_SQL = """
WITH views AS (SELECT DISTINCT * FROM page_views WHERE guid IS NOT NULL AND view_time IS NOT NULL),
marked AS (
  SELECT *, coalesce(view_time - lag(view_time) OVER w > INTERVAL 30 MINUTE, true)::INT AS opens
  FROM views WINDOW w AS (PARTITION BY guid ORDER BY view_time, view_id)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY guid ORDER BY view_time, view_id) AS session FROM marked)
SELECT guid, min(view_time) AS session_start, max(view_time) AS session_end, count(*) AS views, count(DISTINCT ip) AS distinct_ips,
       first(url ORDER BY view_time, view_id) AS entry_url, last(url ORDER BY view_time, view_id) AS exit_url
FROM numbered GROUP BY guid, session
"""

# Labels are passed along links until the smallest guid has reached everyone.
VISITOR_HOUSEHOLDS_SQL = """
WITH RECURSIVE seen AS (SELECT DISTINCT guid, ip FROM page_views WHERE guid IS NOT NULL),
quiet AS (SELECT ip FROM seen WHERE ip IS NOT NULL GROUP BY ip HAVING count(*) <= 2),
links AS (SELECT DISTINCT a.guid AS one, b.guid AS other FROM seen a JOIN seen b USING (ip) WHERE ip IN (SELECT ip FROM quiet)),
reached AS (SELECT DISTINCT guid, guid AS other FROM seen UNION SELECT r.guid, l.other FROM reached r JOIN links l ON r.other = l.one),
homes AS (SELECT guid, min(other) AS household_id FROM reached GROUP BY guid)
SELECT guid, household_id, count(*) OVER (PARTITION BY household_id) AS n_guids FROM homes
"""

AD_REQUEST_BURSTS_SQL = """
WITH requests AS (SELECT DISTINCT ip, event_time, request_id FROM dsp_log WHERE ip <> ''),
windows AS (
  SELECT ip, event_time, count(*) OVER (
    PARTITION BY ip ORDER BY epoch_us(event_time) RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING
  ) AS n FROM requests
)
SELECT ip, count(*) AS requests, max(n) AS peak_requests, first(event_time ORDER BY n DESC, event_time) AS peak_start
FROM windows GROUP BY ip
"""

CAMPAIGN_REACH_SQL = """
WITH requests AS (SELECT DISTINCT campaign_id, CAST(event_time AS DATE) AS day, nullif(ip, '') AS ip, request_id FROM dsp_log),
firsts AS (SELECT campaign_id, ip, min(day) AS day FROM requests WHERE ip IS NOT NULL GROUP BY ALL),
fresh AS (SELECT campaign_id, day, count(*) AS n FROM firsts GROUP BY ALL),
days AS (SELECT campaign_id, day, count(*) AS requests FROM requests GROUP BY ALL)
SELECT d.campaign_id, d.day, requests, coalesce(n, 0) AS new_ips,
       CAST(sum(coalesce(n, 0)) OVER (PARTITION BY d.campaign_id ORDER BY d.day) AS BIGINT) AS reach
FROM days d LEFT JOIN fresh f ON d.campaign_id IS NOT DISTINCT FROM f.campaign_id AND d.day = f.day
"""


def _csv_name(index: int) -> str:
    """A name of a range line, without its quotes; null if the line has fewer fields."""
    field = f"csv[{index}]"
    return f"""CASE WHEN len(csv) < {index} THEN NULL
              WHEN starts_with({field}, '"') AND ends_with({field}, '"') AND length({field}) >= 2
                THEN replace({field}[2:-2], '""', '"')
              ELSE {field} END"""


DISJOINT_RANGES_SQL = f"""
WITH {_RANGE_LINES},
usable AS (
  SELECT DISTINCT TRY_CAST(p[1] AS BIGINT) AS ip_from, TRY_CAST(p[2] AS BIGINT) AS ip_to,
         {_csv_name(3)} AS city_name, {_csv_name(4)} AS region_name
  FROM range_checked WHERE ok AND TRY_CAST(p[1] AS BIGINT) <= TRY_CAST(p[2] AS BIGINT)),
cuts AS (SELECT ip_from AS edge FROM usable UNION SELECT ip_to + 1 FROM usable),
pieces AS (SELECT edge, lead(edge) OVER (ORDER BY edge) - 1 AS until FROM cuts),
looked_up AS (
  SELECT DISTINCT ON (edge) edge, until, city_name, region_name FROM pieces JOIN usable ON edge BETWEEN ip_from AND ip_to
  ORDER BY edge, ip_from DESC, ip_to, region_name NULLS LAST, city_name NULLS LAST),
marked AS (
  SELECT *, (lag(until) OVER w IS DISTINCT FROM edge - 1 OR lag(city_name) OVER w IS DISTINCT FROM city_name
             OR lag(region_name) OVER w IS DISTINCT FROM region_name)::INT AS opens
  FROM looked_up WINDOW w AS (ORDER BY edge)),
numbered AS (SELECT *, sum(opens) OVER (ORDER BY edge) AS run FROM marked)
SELECT min(edge) AS ip_from, max(until) AS ip_to, city_name, region_name FROM numbered GROUP BY run, city_name, region_name"""

FILLED_LOCATIONS_SQL = f"""
WITH {_ad_rows('SELECT * FROM dsp_log')},
parted AS (SELECT *, {_split('location', ',')} AS p FROM checked),
located AS (
  SELECT * EXCLUDE (p), len(p) >= 2 AND (CASE WHEN len(p) > 2 THEN p[2] ELSE p[1] END) <> '' AS own,
         p[1] AS city_name, CASE WHEN len(p) > 2 THEN p[2] ELSE p[1] END AS region_name,
         coalesce(ip_long NOT BETWEEN 167772160 AND 184549375 AND ip_long NOT BETWEEN 2886729728 AND 2887778303
                  AND ip_long NOT BETWEEN 3232235520 AND 3232301055, false) AS own_ip
  FROM parted),
near AS (
  SELECT DISTINCT ON (l.request_id) l.request_id, o.city_name, o.region_name
  FROM located l JOIN located o ON l.ip = o.ip AND l.own_ip AND l.own IS NOT TRUE AND o.own
  ORDER BY l.request_id, o.event_time > l.event_time, abs(epoch_us(o.event_time) - epoch_us(l.event_time)), o.request_id)
SELECT {', '.join('l.' + c for c in _AD_COLUMNS.split(', '))},
       CASE WHEN own THEN l.city_name ELSE n.city_name END AS city_name,
       CASE WHEN own THEN l.region_name ELSE n.region_name END AS region_name,
       CASE WHEN own THEN 'own' WHEN n.request_id IS NOT NULL THEN 'same_ip' END AS location_source
FROM located l LEFT JOIN near n USING (request_id)"""

WORD_PAIRS_SQL = f"""
WITH {_TOKENS},
pairs AS (
  SELECT token AS first_word, lead(token) OVER (PARTITION BY file_name, line_no ORDER BY pos) AS second_word
  FROM toks WHERE token <> ''),
counted AS (SELECT first_word, second_word, count(*) AS n FROM pairs WHERE second_word IS NOT NULL GROUP BY ALL)
SELECT first_word, second_word, n,
       n * sum(n) OVER ()::DOUBLE / (sum(n) OVER (PARTITION BY first_word)::DOUBLE * sum(n) OVER (PARTITION BY second_word)) AS lift
FROM counted"""
