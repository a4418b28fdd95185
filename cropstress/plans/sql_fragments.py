"""Common table expressions for the SQL formulations of the queries.

Each SQL formulation states what a query returns in plain SQL (DuckDB dialect) over
views named like the input tables. It is used by the tests to check the Spark
plans; the jobs themselves never run it. Selected countries are XA and XB and the
target year is 2023 throughout, the defaults of the jobs.
"""

# Shape entries in file order (0-based ordinal).
ENTRIES = """
entries AS (
  SELECT t.file_name, t.country, r.i::INTEGER AS ordinal,
         t.arr[r.i + 1].location AS location,
         t.arr[r.i + 1].sub_location AS sub_location,
         t.arr[r.i + 1].coordinates AS coordinates
  FROM (SELECT file_name, country,
               from_json(body, '[{"location":"VARCHAR","sub_location":"VARCHAR","coordinates":"DOUBLE[][]"}]') AS arr
        FROM shape_files) t,
       range(len(t.arr)) r(i)
)"""

# First matching ring per selected region.
LOOKUP = """
regions AS (
  SELECT DISTINCT location, sub_location FROM crop_regions WHERE location IN ('XA', 'XB')
),
firsts AS (
  SELECT file_name, location, sub_location, min(ordinal) AS ordinal
  FROM entries WHERE location IS NOT NULL AND sub_location IS NOT NULL
  GROUP BY file_name, location, sub_location
),
lookup AS (
  SELECT r.location, r.sub_location, f.ordinal, coalesce(e.coordinates, []::DOUBLE[][]) AS coordinates
  FROM regions r
  LEFT JOIN firsts f
    ON f.file_name = 'crop_regions_' || r.location || '.json'
   AND f.location = r.location AND f.sub_location = r.sub_location
  LEFT JOIN entries e ON e.file_name = f.file_name AND e.ordinal = f.ordinal
)"""

def mask_ctes(source: str, keys: list[str], name: str) -> str:
    """CTEs ``<name>_boxes``, ``<name>_candidates`` and ``<name>``: lattice points
    strictly inside the ring ``coordinates`` of every ``source`` row (even-odd,
    points on an edge or vertex excluded), one row per ``keys`` and point."""
    k = ", ".join(keys)
    return f"""
{name}_boxes AS (
  SELECT {k}, coordinates,
         list_min(list_transform(coordinates, lambda p: p[1])) AS min_lat,
         list_max(list_transform(coordinates, lambda p: p[1])) AS max_lat,
         list_min(list_transform(coordinates, lambda p: p[2])) AS min_lon,
         list_max(list_transform(coordinates, lambda p: p[2])) AS max_lon,
         list_transform(range(len(coordinates)), lambda i: [
             coordinates[i + 1][1], coordinates[i + 1][2],
             coordinates[(i + 1) % len(coordinates) + 1][1], coordinates[(i + 1) % len(coordinates) + 1][2]]) AS edges
  FROM {source} WHERE len(coordinates) > 0
),
{name}_candidates AS (
  SELECT {k}, edges, a * 0.25::DOUBLE AS lat, b * 0.25::DOUBLE AS lon
  FROM {name}_boxes,
       range(ceil(min_lat * 4)::BIGINT, floor(max_lat * 4)::BIGINT + 1) ra(a),
       range(ceil(min_lon * 4)::BIGINT, floor(max_lon * 4)::BIGINT + 1) rb(b)
),
{name} AS (
  SELECT {k}, lat, lon FROM {name}_candidates
  WHERE len(list_filter(edges, lambda e:
          ((e[1] > lat) <> (e[3] > lat))
          AND ((((e[4] - e[2]) * (lat - e[1]) - (e[3] - e[1]) * (lon - e[2])) > 0) = (e[3] > e[1])))) % 2 = 1
    AND len(list_filter(edges, lambda e:
          ((e[4] - e[2]) * (lat - e[1]) - (e[3] - e[1]) * (lon - e[2])) = 0
          AND lat BETWEEN least(e[1], e[3]) AND greatest(e[1], e[3])
          AND lon BETWEEN least(e[2], e[4]) AND greatest(e[2], e[4]))) = 0
)"""


# Lattice points strictly inside each looked-up ring, and their count per region.
MASKS = mask_ctes("lookup", ["location", "sub_location"], "masks") + """,
counts AS (
  SELECT location, sub_location, count(*) AS n_points FROM masks GROUP BY location, sub_location
)"""

# Latest issue per variable, day and wrapped cell.
LANDED = """
raw_rows AS (
  SELECT variable, CAST(time AS DATE) AS date, lat,
         ((lon + 180) % 360 + 360) % 360 - 180 AS lon,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         issued_at, file_name
  FROM grid_obs
),
landed AS (
  SELECT variable, date, lat, lon, value, issued_at, file_name FROM (
    SELECT *, row_number() OVER (
      PARTITION BY variable, date, lat, lon
      ORDER BY issued_at DESC, (value IS NOT NULL) DESC, value DESC NULLS LAST, file_name DESC) AS rn
    FROM raw_rows) WHERE rn = 1
)"""

# Readings with precipitation windows over all dates.
READINGS = """
readings AS (
  SELECT variable, date, lat, lon, value,
         CASE WHEN variable = 'precip' THEN greatest(coalesce(value, 0), 0) ELSE coalesce(value, 0) END AS reading
  FROM landed
),
windowed AS (
  SELECT *,
    CASE WHEN variable = 'precip' AND count(*) OVER w40 = 40 THEN sum(reading) OVER w40 END AS sum_40,
    CASE WHEN variable = 'precip' AND count(*) OVER w10 = 10 THEN sum(reading) OVER w10 END AS sum_10
  FROM readings
  WINDOW w40 AS (PARTITION BY variable, lat, lon ORDER BY date RANGE BETWEEN INTERVAL 39 DAYS PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY variable, lat, lon ORDER BY date RANGE BETWEEN INTERVAL 9 DAYS PRECEDING AND CURRENT ROW)
)"""

# Region-day statistics of the target year(s).
def stats_cte(years_filter: str = "year(w.date) = 2023") -> str:
    return """
stats AS (
  SELECT m.location, m.sub_location, w.variable, w.date,
         avg(w.reading) AS mean_value, count(*) AS n_cells,
         count(w.value) AS n_values, avg(CASE WHEN w.value IS NOT NULL THEN w.reading END) AS mean_present,
         count(*) FILTER (WHERE w.variable = 'tmax' AND w.reading > 33) AS k_hi33,
         count(*) FILTER (WHERE w.variable = 'tmax' AND w.reading > 35) AS k_hi35,
         count(*) FILTER (WHERE w.variable = 'tmax' AND w.reading > 40) AS k_hi40,
         count(*) FILTER (WHERE w.variable = 'tmin' AND w.reading < 0) AS k_fri0,
         count(*) FILTER (WHERE w.variable = 'precip' AND w.sum_40 < 40) AS k_pl40,
         count(*) FILTER (WHERE w.variable = 'precip' AND w.sum_10 > 100) AS k_pg100,
         any_value(c.n_points) AS n_points
  FROM windowed w
  JOIN masks m ON m.lat = w.lat AND m.lon = w.lon
  JOIN counts c ON c.location = m.location AND c.sub_location = m.sub_location
  WHERE """ + years_filter + """
  GROUP BY m.location, m.sub_location, w.variable, w.date
)"""


STATS = stats_cte()

STACKED = """
stacked AS (
  SELECT location, sub_location, date, t.type AS type, t.value AS value FROM (
    SELECT location, sub_location, date, unnest(CASE variable
      WHEN 'tmax' THEN [{'type': 'TMAX', 'value': mean_value},
                        {'type': 'HI33', 'value': k_hi33 / n_points},
                        {'type': 'HI35', 'value': k_hi35 / n_points},
                        {'type': 'HI40', 'value': k_hi40 / n_points}]
      WHEN 'tmin' THEN [{'type': 'TMIN', 'value': mean_value},
                        {'type': 'FRI0', 'value': k_fri0 / n_points}]
      ELSE [{'type': 'PRCP', 'value': mean_value},
            {'type': 'PL40', 'value': k_pl40 / n_points},
            {'type': 'PG100', 'value': k_pg100 / n_points}] END) AS t
    FROM stats)
)"""

CATALOG = """
catalog AS (
  SELECT DISTINCT location, sub_location, sub_sub_location, crop
  FROM crop_regions WHERE location IN ('XA', 'XB')
)"""


def with_ctes(*parts: str) -> str:
    """Join common table expressions into one WITH clause."""
    return "WITH " + ",".join(parts)


METRIC_BASE = with_ctes(ENTRIES, LOOKUP, MASKS, LANDED, READINGS, STATS)

# The labelled nine-metric rows of the target year under the default run stamp.
METRIC_ROWS = """
metric_rows AS (
  SELECT TIMESTAMP '2024-02-01 06:00:00' AS ts, s.date, s.type, s.location, s.sub_location,
         c.sub_sub_location, c.crop, s.value
  FROM stacked s JOIN catalog c ON c.location = s.location AND c.sub_location = s.sub_location
)"""

# The warehouse after appending metric_rows under ids following the highest id in
# (ts, business key) order, cleaned: highest id per key plus forward-dated rows.
REFRESHED = """
appended AS (
  SELECT * FROM metric_history
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM metric_history)
           + row_number() OVER (ORDER BY ts, date, type, location, sub_location, sub_sub_location, crop) AS id,
         ts, date, type, location, sub_location, sub_sub_location, crop, value
  FROM metric_rows
),
refreshed AS (
  SELECT * FROM appended
  WHERE id IN (SELECT max(id) FROM appended
               GROUP BY date, type, location, sub_location, sub_sub_location, crop)
     OR CAST(date AS TIMESTAMP) > ts
)"""

# Export lines parsed: header and blank lines skipped, quoted fields unquoted,
# malformed lines marked.
CSV_PARSED = r"""
csv_text AS (
  SELECT file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM metric_csv WHERE line_no <> 1
),
csv_fields AS (
  SELECT file_name, line_no, line,
         regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^|"]*)(?:\|(?:"(?:[^"]|"")*"|[^|"]*))*') AS well,
         list_transform(regexp_extract_all(t, '(?:^|\|)("(?:[^"]|"")*"|[^|"]*)', 1),
                        lambda f: CASE WHEN starts_with(f, '"')
                                       THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS f
  FROM csv_text WHERE t <> ''
),
csv_ok AS (
  SELECT * FROM csv_fields
  WHERE well AND len(f) = 8
    AND regexp_full_match(f[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(f[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(f[2], '\d{4}-\d{2}-\d{2}') AND try_strptime(f[2], '%Y-%m-%d') IS NOT NULL
    AND (f[8] = '' OR regexp_full_match(f[8], '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?'))
),
csv_rows AS (
  SELECT file_name, line_no, strptime(f[1], '%Y-%m-%d %H:%M:%S') AS ts, CAST(strptime(f[2], '%Y-%m-%d') AS DATE) AS date,
         f[3] AS type, f[4] AS location, f[5] AS sub_location, f[6] AS sub_sub_location, f[7] AS crop,
         CASE WHEN f[8] = '' THEN NULL ELSE CAST(f[8] AS DOUBLE) END AS value
  FROM csv_ok
)"""
