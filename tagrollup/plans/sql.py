"""Reference SQL for the packaged queries, written for DuckDB.

Each constant states, over the same tables registered as views under their
own names, what one query returns; the tests run it next to the Spark job
and compare the rows.  The SQL is an independent restatement of the rules,
not the way the jobs compute them.
"""

from __future__ import annotations

# Trim of U+0000..U+0020 at both ends of a text field.
_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _fields(column: str) -> str:
    """Split at commas, drop trailing empty fields, trim every field."""
    kept = f"regexp_replace({column}, ',+$', '')"
    return (f"list_transform(CASE WHEN {kept} = '' THEN []::VARCHAR[] ELSE string_split({kept}, ',') END, "
            f"lambda x: {_TRIM.format(x='x')})")


def _is_int(x: str, kind: str) -> str:
    return f"(coalesce(regexp_full_match({x}, '[+-]?[0-9]+'), false) AND TRY_CAST({x} AS {kind}) IS NOT NULL)"


def _is_num(x: str) -> str:
    pattern = r"[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"
    return f"(coalesce(regexp_full_match({x}, '{pattern}'), false) AND TRY_CAST({x} AS DOUBLE) IS NOT NULL)"


def _epoch(x: str) -> str:
    ms = f"TRY_CAST({x} AS BIGINT)"
    return f"(to_timestamp({ms} // 1000) + to_microseconds(({ms} % 1000) * 1000))"


FEED_CTE = f"""
feed_split AS (
  SELECT line_id, file_name, received_at, line_no, line, {_fields('line')} AS f FROM feed_lines
), feed_checked AS (
  SELECT *, CASE
    WHEN len(f) < 7 THEN 'too_few_fields'
    WHEN NOT {_is_int('f[3]', 'BIGINT')} THEN 'bad_epoch'
    WHEN NOT ({_is_num('f[4]')} AND {_is_num('f[5]')} AND {_is_num('f[6]')}) THEN 'bad_number'
    WHEN NOT {_is_int('f[7]', 'INTEGER')} THEN 'bad_count'
  END AS reason FROM feed_split
), parsed AS (
  SELECT line_id, file_name, received_at, line_no, f[1] AS source, f[2] AS channel,
         {_epoch('f[3]')} AS date,
         TRY_CAST(f[4] AS DOUBLE) AS sum_value, TRY_CAST(f[6] AS DOUBLE) AS min_value,
         TRY_CAST(f[5] AS DOUBLE) AS max_value, CAST(TRY_CAST(f[7] AS INTEGER) AS BIGINT) AS sample_count
  FROM feed_checked WHERE reason IS NULL
), latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source, channel, date
                                 ORDER BY received_at DESC, file_name DESC, line_no DESC, line_id ASC) AS rn
    FROM parsed) WHERE rn = 1
)"""

TAG_FEED_CTE = f"""
tag_split AS (
  SELECT line_id, file_name, line, {_fields('line')} AS f FROM tag_lines
), staged AS (
  SELECT line_id, f[1] AS source, f[2] AS channel, f[3] AS tag_key, f[4] AS tag_value,
         '(' || f[1] || ',' || f[2] || ',' || f[3] || ',' || f[4] || ')' AS staged_line
  FROM tag_split WHERE len(f) >= 4
)"""

START = "TIMESTAMPTZ '2025-11-01 00:00:00+01:00'"
END = "TIMESTAMPTZ '2025-12-01 00:00:00+01:00'"
START_US = f"epoch_us({START})"
DAY_US = "86400000000"

RANGE_CTE = f"""
kept_tags AS (
  SELECT source, channel, tag_key, tag_value FROM series_tags
  WHERE tag_key <> 'asset' AND tag_value <> 'channel'
), scanned AS (
  SELECT * FROM meter_days WHERE channel = 'GDT' AND date > {START} AND date <= {END}
), day_ends AS (
  SELECT * FROM scanned WHERE (epoch_us(date) - {START_US}) % {DAY_US} = 0
)"""

MERGE = """sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(sum(sample_count) AS BIGINT) AS sample_count"""

# Central European wall clock: +02:00 from the last Sunday of March 01:00 UTC
# to the last Sunday of October 01:00 UTC, +01:00 otherwise.
CET_CTE = """
cet AS (
  SELECT *, epoch_us(date) + CASE WHEN epoch_us(date) >= epoch_us(summer_from) AND epoch_us(date) < epoch_us(summer_until)
                             THEN 7200000000 ELSE 3600000000 END AS wall_us
  FROM (
    SELECT *,
      make_timestamptz(y, 3, 31 - CAST(dayofweek(make_date(y, 3, 31)) AS INTEGER), 1, 0, 0, 'UTC') AS summer_from,
      make_timestamptz(y, 10, 31 - CAST(dayofweek(make_date(y, 10, 31)) AS INTEGER), 1, 0, 0, 'UTC') AS summer_until
    FROM (SELECT *, CAST(year(date AT TIME ZONE 'UTC') AS INTEGER) AS y FROM meter_days)
  )
)"""

# The twelve months of 2025 with their local bounds.
MONTHS_CTE = """
months AS (
  SELECT strftime(make_date(2025, m, 1), '%Y-%m') AS month,
         timezone('Europe/Amsterdam', make_date(2025, m, 1)::TIMESTAMP) AS period_start,
         timezone('Europe/Amsterdam', (make_date(2025, m, 1) + INTERVAL 1 MONTH)::TIMESTAMP) AS period_end
  FROM range(1, 13) t(m)
)"""

# The local days of 2025 with their local bounds.
LOCAL_DAYS_CTE = """
local_days AS (
  SELECT timezone('Europe/Amsterdam', d::TIMESTAMP) AS period_start,
         timezone('Europe/Amsterdam', (d + INTERVAL 1 DAY)::TIMESTAMP) AS period_end
  FROM (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
)"""


READ_MEASUREMENTS_SQL = f"""WITH {FEED_CTE}
SELECT line_id, file_name, received_at, line_no, source, channel, date,
       sum_value, min_value, max_value, sample_count FROM parsed"""

QUARANTINE_FEED_LINES_SQL = f"""WITH {FEED_CTE}
SELECT line_id, file_name, line_no, line, reason FROM feed_checked WHERE reason IS NOT NULL"""

QUARANTINE_REASONS_PER_FILE_SQL = f"""WITH {FEED_CTE}
SELECT file_name, reason, count(*) AS lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM feed_checked WHERE reason IS NOT NULL GROUP BY file_name, reason"""

LATEST_FEED_FACTS_SQL = f"""WITH {FEED_CTE}
SELECT source, channel, date, sum_value, min_value, max_value, sample_count, line_id, received_at FROM latest"""

FEED_CORRECTIONS_SQL = f"""WITH {FEED_CTE}
SELECT source, channel, date, count(*) AS lines,
       count(DISTINCT (sum_value, min_value, max_value, sample_count)) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM parsed GROUP BY source, channel, date HAVING count(*) >= 2"""

LATE_FEED_ROWS_SQL = f"""WITH {FEED_CTE}
SELECT line_id, source, channel, date, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(date)) / 1000000) AS BIGINT) AS lag_seconds
FROM parsed WHERE epoch_us(received_at) - epoch_us(date) > 86400000000"""

FEED_FILE_SUMMARY_SQL = f"""WITH {FEED_CTE}, outcome AS (
  SELECT c.file_name, c.received_at, c.reason, p.source, p.date
  FROM feed_checked c LEFT JOIN parsed p USING (line_id)
)
SELECT file_name, max(received_at) AS received_at, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS malformed,
       count(DISTINCT source) AS sources, min(date) AS first_date, max(date) AS last_date
FROM outcome GROUP BY file_name"""

FEED_LINES_PER_SOURCE_SQL = f"""WITH {FEED_CTE}
SELECT source, count(*) AS lines, count(*) / (SELECT count(*) FROM parsed)::DOUBLE AS share
FROM parsed GROUP BY source"""

STORE_FEED_DRIFT_SQL = f"""WITH {FEED_CTE}
SELECT m.source, m.channel, m.date, m.sum_value AS store_sum, l.sum_value AS feed_sum,
       m.sample_count AS store_count, l.sample_count AS feed_count, l.received_at
FROM meter_days m JOIN latest l USING (source, channel, date)
WHERE m.sum_value IS DISTINCT FROM l.sum_value OR m.min_value IS DISTINCT FROM l.min_value
   OR m.max_value IS DISTINCT FROM l.max_value OR m.sample_count IS DISTINCT FROM l.sample_count"""

LOAD_MEASUREMENTS_SQL = f"""WITH {FEED_CTE}
SELECT source, channel, date, sum_value, min_value, max_value, sample_count FROM latest
UNION ALL
SELECT m.* FROM meter_days m ANTI JOIN latest l USING (source, channel, date)"""

QUARANTINE_TAG_LINES_SQL = f"""WITH {TAG_FEED_CTE}
SELECT line_id, file_name, line, CAST(len(f) AS INTEGER) AS fields FROM tag_split WHERE len(f) < 4"""

LOAD_TAGS_SQL = f"""WITH {TAG_FEED_CTE}
SELECT line_id, source, channel, tag_key, tag_value, staged_line FROM staged"""

READ_STAGED_TAGS_SQL = f"""WITH {TAG_FEED_CTE}, back AS (
  SELECT {_fields("translate(staged_line, '()', '')")} AS f FROM staged
)
SELECT f[1] AS source, f[2] AS channel, f[3] AS tag_key, f[4] AS tag_value FROM back"""

TAG_CHANGES_SQL = f"""WITH {TAG_FEED_CTE},
old AS (SELECT DISTINCT source, channel, tag_key, tag_value FROM series_tags),
new AS (SELECT DISTINCT source, channel, tag_key, tag_value FROM staged)
SELECT *, 'staged_only' AS side FROM (SELECT * FROM old EXCEPT SELECT * FROM new)
UNION ALL
SELECT *, 'feed_only' AS side FROM (SELECT * FROM new EXCEPT SELECT * FROM old)"""

REPEATED_TAGS_SQL = """SELECT source, channel, tag_key, tag_value, count(*) AS copies
FROM series_tags GROUP BY ALL HAVING count(*) >= 2"""

TAG_KEY_CATALOG_SQL = """SELECT tag_key, count(DISTINCT tag_value) AS "values",
       count(DISTINCT (source, channel)) AS series, count(*) AS "rows",
       CAST(max(length(tag_value)) AS INTEGER) AS max_value_length
FROM series_tags GROUP BY tag_key"""

CLEAN_TAGS_SQL = """SELECT source, channel, tag_key, tag_value FROM series_tags
WHERE tag_key <> 'asset' AND tag_value <> 'channel'"""

SCAN_DAILY_SQL = f"""WITH {RANGE_CTE}
SELECT * FROM scanned"""

DAY_END_FACTS_SQL = f"""WITH {RANGE_CTE}
SELECT *, date - INTERVAL 24 HOURS AS period_start FROM day_ends"""

OFF_GRID_FACTS_SQL = f"""WITH {RANGE_CTE}
SELECT *, CAST(((epoch_us(date) - {START_US}) % {DAY_US}) // 1000000 AS BIGINT) AS offset_seconds
FROM scanned WHERE (epoch_us(date) - {START_US}) % {DAY_US} <> 0"""

TAGGED_FACTS_SQL = f"""WITH {RANGE_CTE}
SELECT f.source, f.channel, f.date, t.tag_key, t.tag_value, f.sum_value, f.min_value, f.max_value, f.sample_count
FROM scanned f JOIN kept_tags t USING (source, channel)"""

MERGE_SUMMARIES_BY_CHANNEL_DAY_SQL = f"""SELECT channel, date, {MERGE} FROM meter_days GROUP BY channel, date"""

ROLLUP_SERIES_PERIOD_SQL = f"""WITH {RANGE_CTE}
SELECT source, channel, {MERGE} FROM scanned GROUP BY source, channel"""

ROLLUP_TAGS_DAILY_SQL = f"""WITH {RANGE_CTE}
SELECT tag_key, tag_value, channel, date - INTERVAL 24 HOURS AS period_start, date AS period_end, {MERGE}
FROM day_ends JOIN kept_tags USING (source, channel) GROUP BY tag_key, tag_value, channel, date"""

ROLLUP_TAGS_PERIOD_SQL = f"""WITH {RANGE_CTE}
SELECT tag_key, tag_value, channel, {START} AS period_start, {END} AS period_end, {MERGE}
FROM scanned JOIN kept_tags USING (source, channel) GROUP BY tag_key, tag_value, channel"""

ROLLUP_TAGS_ALL_CHANNELS_DAILY_SQL = f"""WITH kept_tags AS (
  SELECT source, channel, tag_key, tag_value FROM series_tags WHERE tag_key <> 'asset' AND tag_value <> 'channel'
), day_ends AS (
  SELECT * FROM meter_days WHERE date > {START} AND date <= {END} AND (epoch_us(date) - {START_US}) % {DAY_US} = 0
)
SELECT tag_key, tag_value, channel, date - INTERVAL 24 HOURS AS period_start, date AS period_end, {MERGE}
FROM day_ends JOIN kept_tags USING (source, channel) GROUP BY tag_key, tag_value, channel, date"""

CONSOLIDATE_DAYS_AND_MONTH_SQL = f"""{ROLLUP_TAGS_DAILY_SQL}
UNION ALL
SELECT tag_key, tag_value, channel, {START} AS period_start, {END} AS period_end, {MERGE}
FROM meter_days JOIN series_tags USING (source, channel)
WHERE channel = 'GDT' AND date > {START} AND date <= {END} AND tag_key <> 'asset' AND tag_value <> 'channel'
GROUP BY tag_key, tag_value, channel"""

RECONCILE_DAYS_TO_MONTH_SQL = f"""WITH {RANGE_CTE},
month AS (SELECT tag_key, tag_value, channel, sum(sum_value) AS month_sum, CAST(sum(sample_count) AS BIGINT) AS month_count
          FROM scanned JOIN kept_tags USING (source, channel) GROUP BY ALL),
days AS (SELECT tag_key, tag_value, channel, sum(sum_value) AS days_sum, CAST(sum(sample_count) AS BIGINT) AS days_count
         FROM day_ends JOIN kept_tags USING (source, channel) GROUP BY ALL)
SELECT tag_key, tag_value, channel, month_sum, coalesce(days_sum, 0.0) AS days_sum, month_count,
       coalesce(days_count, 0) AS days_count, month_count - coalesce(days_count, 0) AS gap_count
FROM month LEFT JOIN days USING (tag_key, tag_value, channel)"""

MEAN_READING_PER_TAG_SQL = f"""WITH {RANGE_CTE}
SELECT tag_key, tag_value, channel,
       CASE WHEN sum(sample_count) <> 0 THEN sum(sum_value) / sum(sample_count) END AS mean_reading,
       CAST(sum(sample_count) AS BIGINT) AS sample_count
FROM scanned JOIN kept_tags USING (source, channel) GROUP BY tag_key, tag_value, channel"""

SERIES_PER_TAG_VALUE_SQL = f"""WITH {RANGE_CTE}
SELECT tag_key, tag_value, channel, count(DISTINCT source) AS series, count(*) AS tag_rows
FROM kept_tags SEMI JOIN (SELECT DISTINCT source, channel FROM scanned) s USING (source, channel)
GROUP BY tag_key, tag_value, channel"""

TOP_TAG_VALUES_SQL = f"""WITH {RANGE_CTE}, totals AS (
  SELECT tag_value, sum(sum_value) AS sum_value, CAST(sum(sample_count) AS BIGINT) AS sample_count
  FROM scanned JOIN kept_tags USING (source, channel) WHERE tag_key = 'zipCode' GROUP BY tag_value
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY isnan(sum_value) DESC, sum_value DESC, tag_value ASC) AS INTEGER) AS rank,
         tag_value, sum_value, sample_count FROM totals)
WHERE rank <= 10"""

ROLLUP_TAG_PAIRS_SQL = f"""WITH {RANGE_CTE},
zips AS (SELECT source, channel, tag_value AS zip_code FROM series_tags WHERE tag_key = 'zipCode'),
segs AS (SELECT source, channel, tag_value AS segment FROM series_tags WHERE tag_key = 'segment')
SELECT zip_code, segment, channel, {MERGE}
FROM scanned JOIN zips USING (source, channel) JOIN segs USING (source, channel)
GROUP BY zip_code, segment, channel"""

FORMAT_PERIOD_LABELS_SQL = """SELECT DISTINCT date,
       strftime(date AT TIME ZONE 'UTC' + INTERVAL 1 HOUR, '%Y-%m-%dT%H:%M:%S.%g') || '+01:00' AS label
FROM meter_days"""

VALIDATE_DAILY_STORE_SQL = """WITH checks AS (
  SELECT source, channel, date, unnest([
    CASE WHEN isnan(sum_value) OR coalesce(isnan(min_value), false) OR coalesce(isnan(max_value), false) THEN 'nan_value' END,
    CASE WHEN sample_count < 0 THEN 'count_negative' END,
    CASE WHEN sample_count = 0 AND (min_value IS NOT NULL OR max_value IS NOT NULL OR sum_value <> 0) THEN 'empty_with_values' END,
    CASE WHEN sample_count > 0 AND (min_value IS NULL OR max_value IS NULL) THEN 'values_missing' END,
    CASE WHEN min_value IS NOT NULL AND max_value IS NOT NULL AND NOT isnan(min_value) AND NOT isnan(max_value)
              AND min_value > max_value THEN 'min_above_max' END,
    CASE WHEN min_value IS NOT NULL AND max_value IS NOT NULL AND NOT isnan(min_value) AND NOT isnan(max_value)
              AND NOT isnan(sum_value) AND sample_count > 0
              AND (sum_value < min_value * sample_count - (abs(min_value * sample_count) * 1e-9 + 1e-9)
                   OR sum_value > max_value * sample_count + (abs(max_value * sample_count) * 1e-9 + 1e-9))
         THEN 'sum_outside_bounds' END]) AS rule
  FROM meter_days
)
SELECT * FROM checks WHERE rule IS NOT NULL"""

SERIES_COVERAGE_SQL = """SELECT source, channel, count(*) AS "rows", min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (WHERE sample_count = 0) AS empty_rows,
       count(*) FILTER (WHERE isnan(sum_value) OR coalesce(isnan(min_value), false) OR coalesce(isnan(max_value), false)) AS nan_rows,
       CAST(sum(sample_count) AS BIGINT) AS total
FROM meter_days GROUP BY source, channel"""

UNTAGGED_SERIES_SQL = """SELECT source, channel, count(*) AS "rows" FROM meter_days m
WHERE NOT EXISTS (SELECT 1 FROM series_tags t WHERE t.source = m.source AND t.channel = m.channel)
GROUP BY source, channel"""

ORPHAN_TAGS_SQL = """SELECT source, channel, count(*) AS tag_rows FROM series_tags t
WHERE NOT EXISTS (SELECT 1 FROM meter_days m WHERE t.source = m.source AND t.channel = m.channel)
GROUP BY source, channel"""

STAMP_ALIGNMENT_PROFILE_SQL = f"""WITH {CET_CTE}
SELECT source, channel, CASE
    WHEN wall_us % 86400000000 = 0 THEN 'local_midnight'
    WHEN epoch_us(date) % 86400000000 = 0 THEN 'utc_midnight'
    WHEN wall_us % 86400000000 = 43200000000 THEN 'local_noon'
    ELSE 'other' END AS stamp_class, count(*) AS "rows"
FROM cet GROUP BY ALL"""

MISSING_DAYS_PER_SERIES_SQL = f"""WITH {RANGE_CTE},
spans AS (SELECT source, channel, min(date) AS first_end, max(date) AS last_end FROM day_ends GROUP BY ALL),
calendar AS (SELECT {START} + to_microseconds(i * {DAY_US}) AS period_end FROM range(1, 31) t(i))
SELECT s.source, s.channel, c.period_end FROM spans s JOIN calendar c
  ON c.period_end >= s.first_end AND c.period_end <= s.last_end
WHERE NOT EXISTS (SELECT 1 FROM day_ends d WHERE d.source = s.source AND d.channel = s.channel AND d.date = c.period_end)"""

SERIES_MONTHLY_SUMMARIES_SQL = f"""WITH {MONTHS_CTE}
SELECT source, channel, month, period_start, period_end, {MERGE}
FROM meter_days JOIN months ON date > period_start AND date <= period_end
GROUP BY source, channel, month, period_start, period_end"""

ROLLUP_TAGS_MONTHLY_YEAR_SQL = f"""WITH {MONTHS_CTE}, kept_tags AS (
  SELECT source, channel, tag_key, tag_value FROM series_tags WHERE tag_key <> 'asset' AND tag_value <> 'channel'
)
SELECT month, tag_key, tag_value, channel, period_start, period_end, {MERGE}
FROM meter_days JOIN months ON date > period_start AND date <= period_end
JOIN kept_tags USING (source, channel)
GROUP BY month, tag_key, tag_value, channel, period_start, period_end"""

BACKFILL_DAILY_CONSOLIDATIONS_YEAR_SQL = f"""WITH {LOCAL_DAYS_CTE}, kept_tags AS (
  SELECT source, channel, tag_key, tag_value FROM series_tags WHERE tag_key <> 'asset' AND tag_value <> 'channel'
)
SELECT tag_key, tag_value, channel, period_start, period_end, {MERGE}
FROM meter_days JOIN local_days ON date = period_end
JOIN kept_tags USING (source, channel)
GROUP BY tag_key, tag_value, channel, period_start, period_end"""

COMPLETE_DAILY_SUMS_SQL = f"""WITH {RANGE_CTE},
measured AS (SELECT source, channel, date, sum_value FROM day_ends WHERE sample_count > 0),
spans AS (SELECT source, channel, min(date) AS first_end, max(date) AS last_end FROM measured GROUP BY ALL),
calendar AS (SELECT {START} + to_microseconds(i * {DAY_US}) AS period_end FROM range(1, 31) t(i)),
days AS (SELECT source, channel, period_end FROM spans JOIN calendar ON period_end BETWEEN first_end AND last_end),
nearest AS (
  SELECT d.*, m.sum_value AS exact, m.source IS NULL AS estimated,
         (SELECT max_by((date, sum_value), date) FROM measured b WHERE b.source = d.source AND b.channel = d.channel AND b.date < d.period_end) AS b,
         (SELECT min_by((date, sum_value), date) FROM measured a WHERE a.source = d.source AND a.channel = d.channel AND a.date > d.period_end) AS a
  FROM days d LEFT JOIN measured m ON m.source = d.source AND m.channel = d.channel AND m.date = d.period_end)
SELECT source, channel, period_end,
       CASE WHEN NOT estimated THEN exact
            WHEN isfinite(b[2]) AND isfinite(a[2]) THEN b[2] + (a[2] - b[2]) *
              (epoch_us(period_end) - epoch_us(b[1])) / (epoch_us(a[1]) - epoch_us(b[1])) END AS sum_value,
       estimated
FROM nearest"""

CONSOLIDATE_UNIFIED_TAGS_SQL = f"""WITH {RANGE_CTE}, spelled AS (
  SELECT tag_key, tag_value, count(*) AS n, lower({_TRIM.format(x='tag_value')}) AS v FROM kept_tags GROUP BY ALL
), usual AS (
  SELECT tag_key, tag_value, first_value(tag_value) OVER (PARTITION BY tag_key, v ORDER BY n DESC, tag_value) AS usual FROM spelled
)
SELECT tag_key, usual AS tag_value, channel, date - INTERVAL 24 HOURS AS period_start, date AS period_end, {MERGE}
FROM day_ends JOIN kept_tags USING (source, channel) JOIN usual USING (tag_key, tag_value)
GROUP BY tag_key, usual, channel, date"""

RECONCILE_TAG_KEYS_SQL = f"""WITH {RANGE_CTE}, keyed AS (SELECT DISTINCT source, channel, tag_key FROM kept_tags),
covered AS (SELECT tag_key, sum(sum_value) AS s, CAST(sum(sample_count) AS BIGINT) AS n, count(DISTINCT source) AS series
            FROM scanned JOIN keyed USING (source, channel) GROUP BY tag_key),
counted AS (SELECT tag_key, sum(sum_value) AS s, CAST(sum(sample_count) AS BIGINT) AS n
            FROM scanned JOIN kept_tags USING (source, channel) GROUP BY tag_key),
whole AS (SELECT sum(sum_value) AS s, CAST(sum(sample_count) AS BIGINT) AS n, count(DISTINCT source) AS series FROM scanned)
SELECT tag_key, 'GDT' AS channel, w.s AS channel_sum, v.s AS covered_sum, t.s AS tags_sum, w.n AS channel_count,
       v.n AS covered_count, t.n AS tags_count, w.series - v.series AS uncovered_series
FROM covered v JOIN counted t USING (tag_key) CROSS JOIN whole w"""

EXPLAIN_MISSING_DAYS_SQL = f"""WITH {FEED_CTE}, missing AS (SELECT * FROM ({MISSING_DAYS_PER_SERIES_SQL})),
about AS (SELECT f[1] AS source, f[2] AS channel, TRY_CAST(f[3] AS BIGINT) AS ms, received_at, reason FROM feed_checked
          WHERE len(f) >= 3 AND {_is_int('f[3]', 'BIGINT')})
SELECT m.source, m.channel, m.period_end,
       CASE WHEN count(a.ms) FILTER (reason IS NULL) > 0 THEN 'not_loaded' WHEN count(a.ms) > 0 THEN 'malformed' ELSE 'not_sent' END AS cause,
       count(a.ms) AS lines, max(a.received_at) AS last_received
FROM missing m LEFT JOIN about a ON a.source = m.source AND a.channel = m.channel AND a.ms * 1000 = epoch_us(m.period_end)
GROUP BY ALL"""

FLAG_UNUSUAL_DAYS_SQL = f"""WITH facts AS (
  SELECT source, channel, date, sum_value / sample_count AS reading FROM meter_days
  WHERE channel = 'GDT' AND sample_count > 0 AND isfinite(sum_value)
), known AS (
  SELECT f.source, f.channel, f.date, f.reading, list(h.reading) AS hist, median(h.reading) AS usual
  FROM facts f JOIN facts h ON h.source = f.source AND h.date < f.date AND h.date >= f.date - INTERVAL 672 HOURS
  WHERE f.date > {START} AND f.date <= {END} GROUP BY ALL HAVING count(*) >= 14
), spreads AS (SELECT *, list_median(list_transform(hist, lambda x: abs(x - usual))) AS spread FROM known)
SELECT source, channel, date, reading, usual, spread FROM spreads WHERE abs(reading - usual) > 6 * spread"""
