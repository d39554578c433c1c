"""DuckDB statements of what the jobs compute, over the landed tables.

Each constant is a standalone SQL query over views named like the landed
tables (``crime_reports``, ``accident_reports``, ``boundary_files``, ...).
They restate the jobs declaratively with a different method (the spatial
tests join points to every edge instead of using band indexes) and are used
by the test suite to check the Spark jobs row for row.
"""

from __future__ import annotations

# Date text: yyyy, yyyy-M or yyyy-M-d, optionally followed by T or a space.
_DATE_RE = r"(?s)^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$"
_NUM_RE = r"^\s*[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN|Infinity)\s*$"


def _date(col: str) -> str:
    return f"""CASE WHEN regexp_matches({col}, '{_DATE_RE}') THEN TRY_CAST(
      regexp_extract({col}, '(?s)^\\s*(\\d{{4}})', 1) || '-' ||
      lpad(coalesce(nullif(regexp_extract({col}, '(?s)^\\s*\\d{{4}}-(\\d{{1,2}})', 1), ''), '1'), 2, '0') || '-' ||
      lpad(coalesce(nullif(regexp_extract({col}, '(?s)^\\s*\\d{{4}}-\\d{{1,2}}-(\\d{{1,2}})', 1), ''), '1'), 2, '0')
      AS DATE) END"""


def _num(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '{_NUM_RE}') THEN "
            f"TRY_CAST(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")


_BOX = ("lat BETWEEN 45.0 AND 46.1 AND lon BETWEEN -74.2 AND -73.2 "
        "AND NOT isnan(lat) AND NOT isnan(lon)")

CURATED_CRIME = f"""
WITH p AS (
  SELECT trim(CATEGORIE, ' ') AS categorie, trim(QUART, ' ') AS quart, trim(PDQ, ' ') AS pdq,
         {_date('DATE')} AS event_date, {_num('LATITUDE')} AS lat, {_num('LONGITUDE')} AS lon
  FROM crime_reports)
SELECT categorie, min(quart) AS quart, pdq, event_date, lat, lon,
       strftime(event_date, '%Y') AS year, strftime(event_date, '%m') AS month
FROM p
WHERE event_date IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND {_BOX}
GROUP BY event_date, pdq, lat, lon, categorie
"""

CURATED_ACCIDENTS = f"""
WITH p AS (
  SELECT GRAVITE AS gravite, CD_MUNCP AS cd_muncp, MRC AS mrc,
         {_date('DT_ACCDN')} AS event_date, {_num('LOC_LAT')} AS lat, {_num('LOC_LONG')} AS lon
  FROM accident_reports)
SELECT gravite, cd_muncp, event_date, lat, lon, min(mrc) AS mrc,
       strftime(event_date, '%Y') AS year, strftime(event_date, '%m') AS month
FROM p
WHERE event_date IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND {_BOX}
  AND coalesce(regexp_matches(mrc, 'Montr[eé]al[ \\t\\n\\x0B\\f\\r]*\\(66'), false)
GROUP BY event_date, cd_muncp, lat, lon, gravite
"""


def _truthy(props: str, key: str) -> str:
    v = f"json_extract({props}, '$.\"{key}\"')"
    t = f"json_type({v})"
    s = f"json_extract_string({v}, '$')"
    return (f"CASE WHEN {v} IS NULL OR {t} = 'NULL' THEN NULL "
            f"WHEN {t} = 'VARCHAR' AND {s} = '' THEN NULL "
            f"WHEN {t} = 'BOOLEAN' AND {s} = 'false' THEN NULL "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST({s} AS DOUBLE) = 0 THEN NULL "
            f"ELSE {s} END")


_NAME = "coalesce(" + ", ".join(_truthy("props", k) for k in ("name", "NOM", "nom", "borough")) + ")"
_CODE = "coalesce(" + ", ".join(_truthy("props", k) for k in ("code", "ID", "id")) + f", {_NAME})"

# Areas of every boundary file: file_name, ordinal, borough_code, borough_name, parts
# (parts as DOUBLE[][][][]: part, ring, position, ordinate).
AREAS_CTE = f"""
feats AS (
  SELECT file_name, unnest(fs) AS feat, generate_subscripts(fs, 1) - 1 AS ordinal
  FROM (SELECT file_name, CAST(json_extract(body, '$.features') AS JSON[]) AS fs FROM boundary_files)),
typed AS (
  SELECT file_name, ordinal, json_extract(feat, '$.properties') AS props,
         CASE json_extract_string(feat, '$.geometry.type')
           WHEN 'Polygon' THEN [CAST(json_extract(feat, '$.geometry.coordinates') AS DOUBLE[][][])]
           WHEN 'MultiPolygon' THEN CAST(json_extract(feat, '$.geometry.coordinates') AS DOUBLE[][][][])
         END AS parts
  FROM feats),
areas AS (
  SELECT file_name, CAST(ordinal AS BIGINT) AS ordinal, {_CODE} AS borough_code,
         {_NAME} AS borough_name, parts
  FROM typed WHERE parts IS NOT NULL)"""

EDGES_CTE = """
parts AS (
  SELECT file_name, ordinal, unnest(parts) AS rings, generate_subscripts(parts, 1) - 1 AS part
  FROM areas),
rings AS (
  SELECT file_name, ordinal, part, unnest(rings) AS pts, generate_subscripts(rings, 1) - 1 AS ring
  FROM parts),
edges0 AS (
  SELECT file_name, ordinal, part, ring,
         unnest(list_transform(range(len(pts)), lambda i: [pts[i + 1][1], pts[i + 1][2],
                pts[((i + 1) % len(pts)) + 1][1], pts[((i + 1) % len(pts)) + 1][2]])) AS e
  FROM rings WHERE len(pts) > 0),
edges AS (
  SELECT file_name, ordinal, part, ring, e[1] AS x1, e[2] AS y1, e[3] AS x2, e[4] AS y2,
         least(e[2], e[4]) AS ylo, greatest(e[2], e[4]) AS yhi
  FROM edges0 WHERE e[2] <> e[4])"""


def containment_ctes(points: str, file_name: str) -> str:
    """CTEs 'inside(id, ordinal)' for points(id, lon, lat) and one boundary file."""
    return f"""
hits AS (
  SELECT pt.id, e.ordinal, e.part, e.ring, count(*) AS n
  FROM {points} pt JOIN edges e
    ON pt.lat >= e.ylo AND pt.lat < e.yhi
  WHERE e.file_name = '{file_name}'
    AND pt.lon < (e.x2 - e.x1) * (pt.lat - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY ALL),
odd AS (SELECT * FROM hits WHERE n % 2 = 1),
inside AS (
  SELECT DISTINCT id, ordinal FROM (
    SELECT id, ordinal, part FROM odd WHERE ring = 0
    EXCEPT SELECT id, ordinal, part FROM odd WHERE ring > 0))"""


def tagged(curated_sql: str, key_cols: str) -> str:
    return f"""
WITH cur AS ({curated_sql}),
pts AS (SELECT row_number() OVER () AS id, * FROM cur),
{AREAS_CTE},
{EDGES_CTE},
{containment_ctes('pts', 'ref/boroughs.geojson')},
first AS (SELECT id, min(ordinal) AS ordinal FROM inside GROUP BY id),
dim AS (SELECT ordinal, borough_code, borough_name FROM areas WHERE file_name = 'ref/boroughs.geojson')
SELECT {key_cols}, dim.borough_code, dim.borough_name,
       CAST(floor((lon + 180.0::DOUBLE) / 0.0025::DOUBLE) AS BIGINT) AS bin_x,
       CAST(floor((lat + 90.0::DOUBLE) / 0.0025::DOUBLE) AS BIGINT) AS bin_y,
       'bin_' || CAST(floor((lon + 180.0::DOUBLE) / 0.0025::DOUBLE) AS BIGINT) || '_' ||
       CAST(floor((lat + 90.0::DOUBLE) / 0.0025::DOUBLE) AS BIGINT) AS bin_id
FROM pts LEFT JOIN first USING (id) LEFT JOIN dim USING (ordinal)
"""


CRIME_WITH_AREAS = tagged(CURATED_CRIME, "categorie, quart, pdq, event_date, lat, lon, year, month")
ACCIDENTS_WITH_AREAS = tagged(CURATED_ACCIDENTS,
                              "gravite, cd_muncp, event_date, lat, lon, mrc, year, month")

AREA_BOUNDARIES = f"""
WITH {AREAS_CTE}
SELECT file_name, ordinal, borough_code, borough_name,
       list_transform(parts, lambda p: list_transform(p, lambda r: list_transform(r, lambda q:
         {{'x': q[1], 'y': q[2]}}))) AS geom
FROM areas
"""

AREA_MONTH_COUNTS = f"""
WITH c AS ({CRIME_WITH_AREAS}), a AS ({ACCIDENTS_WITH_AREAS}),
{AREAS_CTE},
ev AS (
  SELECT borough_code AS area_id, strftime(event_date, '%Y-%m') AS period, 1 AS c, 0 AS a FROM c
  UNION ALL
  SELECT borough_code, strftime(event_date, '%Y-%m'), 0, 1 FROM a),
counts AS (SELECT area_id, period, sum(c) AS crimes, sum(a) AS accidents FROM ev
           WHERE area_id IS NOT NULL GROUP BY ALL),
codes AS (SELECT DISTINCT borough_code AS area_id FROM areas
          WHERE file_name = 'ref/boroughs.geojson' AND borough_code IS NOT NULL),
periods AS (SELECT DISTINCT period FROM counts)
SELECT codes.area_id, periods.period,
       CAST(coalesce(crimes, 0) AS BIGINT) AS crimes, CAST(coalesce(accidents, 0) AS BIGINT) AS accidents
FROM codes CROSS JOIN periods LEFT JOIN counts USING (area_id, period)
"""


def _with(**ctes) -> str:
    return "WITH " + ",\n".join(f"{k} AS ({v})" for k, v in ctes.items())


_SCORE = """
SELECT area_id, period, crimes, accidents,
       CASE WHEN peak = 0 THEN 100.0 ELSE ((10000 * (peak - load)) // peak) / 100.0 END AS safety_score,
       CASE WHEN peak = 0 OR ((10000 * (peak - load)) // peak) / 100.0 >= 67 THEN 'green'
            WHEN ((10000 * (peak - load)) // peak) / 100.0 >= 34 THEN 'yellow' ELSE 'red' END AS color
FROM (SELECT *, crimes + accidents AS load, max(crimes + accidents) OVER (PARTITION BY period) AS peak
      FROM amc)"""

AREA_SCORES = _with(amc=AREA_MONTH_COUNTS) + _SCORE

LATEST_SCORE_PER_AREA = _with(amc=AREA_MONTH_COUNTS, s=_SCORE) + """
SELECT area_id, arg_max(period, period) AS period, arg_max(safety_score, period) AS safety_score,
       arg_max(color, period) AS color, arg_max(crimes, period) AS crimes,
       arg_max(accidents, period) AS accidents
FROM s GROUP BY area_id"""

AREA_SCORE_COLOUR_CHANGES = _with(amc=AREA_MONTH_COUNTS, s=_SCORE) + """
SELECT * FROM (
  SELECT area_id, period, lag(period) OVER w AS prev_period, lag(color) OVER w AS prev_color,
         color, lag(safety_score) OVER w AS prev_score, safety_score AS score
  FROM s WINDOW w AS (PARTITION BY area_id ORDER BY period))
WHERE prev_period IS NOT NULL AND color <> prev_color"""

AREA_YEAR_OVER_YEAR = _with(amc=AREA_MONTH_COUNTS) + """,
y AS (SELECT area_id, substr(period, 1, 4) AS year, CAST(sum(crimes) AS BIGINT) AS crimes
      FROM amc GROUP BY ALL)
SELECT a.area_id, a.year, a.crimes, b.crimes AS prev_crimes,
       CASE WHEN b.crimes IS NULL OR b.crimes = 0 THEN NULL
            ELSE (a.crimes - b.crimes) / CAST(b.crimes AS DOUBLE) END AS change
FROM y a LEFT JOIN y b ON a.area_id = b.area_id AND CAST(b.year AS INT) = CAST(a.year AS INT) - 1"""

AREA_ROLLING_12_MONTH = _with(amc=AREA_MONTH_COUNTS) + """,
m AS (SELECT *, CAST(substr(period, 1, 4) AS INT) * 12 + CAST(substr(period, 6, 2) AS INT) - 1 AS mi
      FROM amc)
SELECT a.area_id, a.period, CAST(sum(b.crimes) AS BIGINT) AS crimes_12m,
       CAST(sum(b.accidents) AS BIGINT) AS accidents_12m
FROM m a JOIN m b ON a.area_id = b.area_id AND b.mi BETWEEN a.mi - 11 AND a.mi
GROUP BY a.area_id, a.period"""

AREA_MONTHLY_RANK = _with(amc=AREA_MONTH_COUNTS) + """
SELECT period, area_id, crimes + accidents AS load,
       CAST(rank() OVER (PARTITION BY period ORDER BY crimes + accidents DESC) AS INT) AS rank
FROM amc"""

GRID_CELL_MONTH_COUNTS = _with(c=CRIME_WITH_AREAS, a=ACCIDENTS_WITH_AREAS) + """
SELECT bin_id, bin_x, bin_y, period, CAST(sum(c) AS BIGINT) AS crimes, CAST(sum(a) AS BIGINT) AS accidents
FROM (SELECT bin_id, bin_x, bin_y, strftime(event_date, '%Y-%m') AS period, 1 AS c, 0 AS a FROM c
      UNION ALL
      SELECT bin_id, bin_x, bin_y, strftime(event_date, '%Y-%m'), 0, 1 FROM a)
GROUP BY ALL"""

TOP_HOTSPOT_CELLS_PER_AREA = _with(c=CRIME_WITH_AREAS) + """
SELECT borough_code, rank, bin_id, crimes FROM (
  SELECT borough_code, bin_id, count(*) AS crimes,
         CAST(row_number() OVER (PARTITION BY borough_code ORDER BY count(*) DESC, bin_id) AS INT) AS rank
  FROM c WHERE borough_code IS NOT NULL GROUP BY borough_code, bin_id)
WHERE rank <= 5"""

AREA_CATEGORY_MIX = _with(c=CRIME_WITH_AREAS) + """
SELECT borough_code, categorie, count(*) AS crimes,
       count(*) / sum(count(*)) OVER (PARTITION BY borough_code) AS share
FROM c WHERE borough_code IS NOT NULL GROUP BY borough_code, categorie"""

ACCIDENT_SEVERITY_BY_AREA_YEAR = _with(a=ACCIDENTS_WITH_AREAS) + """
SELECT borough_code, year, gravite, count(*) AS collisions FROM a GROUP BY ALL"""

DISTRICT_SHIFT_PROFILE = _with(c=CURATED_CRIME) + """
SELECT pdq, quart, count(*) AS crimes, count(*) / sum(count(*)) OVER (PARTITION BY pdq) AS share
FROM c GROUP BY pdq, quart"""

DISTRICT_AREA_CROSSWALK = _with(c=CRIME_WITH_AREAS) + """
SELECT pdq, borough_code, count(*) AS crimes,
       row_number() OVER (PARTITION BY pdq ORDER BY count(*) DESC, borough_code) = 1 AS is_main
FROM c WHERE pdq IS NOT NULL AND borough_code IS NOT NULL GROUP BY pdq, borough_code"""

UNASSIGNED_EVENTS_BY_CELL = _with(c=CRIME_WITH_AREAS, a=ACCIDENTS_WITH_AREAS) + """
SELECT bin_id, CAST(sum(c) AS BIGINT) AS crimes, CAST(sum(a) AS BIGINT) AS accidents,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM (SELECT bin_id, event_date, 1 AS c, 0 AS a FROM c WHERE borough_code IS NULL
      UNION ALL SELECT bin_id, event_date, 0, 1 FROM a WHERE borough_code IS NULL)
GROUP BY bin_id"""

GRID_PYRAMID_COUNTS = _with(c=CRIME_WITH_AREAS) + """,
s AS (SELECT unnest([0.0025::DOUBLE, 0.01::DOUBLE, 0.04::DOUBLE]) AS cell_size),
cells AS (SELECT cell_size, CAST(floor((lon + 180.0::DOUBLE) / cell_size) AS BIGINT) AS cell_x,
                 CAST(floor((lat + 90.0::DOUBLE) / cell_size) AS BIGINT) AS cell_y FROM c, s)
SELECT cell_size, cell_x, cell_y, count(*) AS crimes FROM cells GROUP BY ALL
UNION ALL
SELECT cell_size, NULL, NULL, count(*) FROM cells GROUP BY cell_size"""

SEVERE_COLLISION_CELLS = _with(a=ACCIDENTS_WITH_AREAS) + """,
sev AS (SELECT *, regexp_replace(gravite, '^\\s+|\\s+$', '', 'g') AS g FROM a
        WHERE regexp_replace(gravite, '^\\s+|\\s+$', '', 'g') IN ('Grave', 'Mortel')),
cell AS (SELECT bin_id, count(*) AS severe, count(*) FILTER (WHERE g = 'Mortel') AS fatal
         FROM sev GROUP BY bin_id),
area AS (SELECT bin_id, arg_min(borough_code, (-n, borough_code)) AS borough_code FROM (
           SELECT bin_id, borough_code, count(*) AS n FROM sev WHERE borough_code IS NOT NULL
           GROUP BY ALL) GROUP BY bin_id)
SELECT CAST(row_number() OVER (ORDER BY severe DESC, fatal DESC, bin_id) AS INT) AS rank,
       cell.bin_id, severe, fatal, area.borough_code
FROM cell LEFT JOIN area USING (bin_id)
ORDER BY severe DESC, fatal DESC, bin_id LIMIT 50"""

CURRENT_CRIME_RECORDS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY landed_at DESC, snapshot_file DESC) AS rn,
         CAST(count(DISTINCT snapshot_file) OVER (PARTITION BY _id) AS INT) AS versions,
         min(landed_at) OVER (PARTITION BY _id) AS first_landed_at
  FROM crime_reports) WHERE rn = 1"""

LATE_ARRIVAL_PROFILE = f"""
WITH f AS (
  SELECT 'crime' AS dataset, _id::VARCHAR AS id, arg_min_null(DATE, landed_at) AS t, min(landed_at) AS l
  FROM crime_reports GROUP BY _id
  UNION ALL
  SELECT 'accidents', NO_SEQ_COLL, arg_min_null(DT_ACCDN, landed_at), min(landed_at)
  FROM accident_reports GROUP BY NO_SEQ_COLL),
p AS (SELECT dataset, {_date('t')} AS d, l FROM f),
g AS (SELECT dataset, strftime(d, '%Y-%m') AS event_month,
             date_diff('day', d, CAST(l AT TIME ZONE 'UTC' AS DATE)) AS lag FROM p WHERE d IS NOT NULL)
SELECT dataset, event_month, count(*) AS records, count(*) FILTER (WHERE lag <= 30) AS within_30,
       count(*) FILTER (WHERE lag > 30 AND lag <= 365) AS within_365,
       count(*) FILTER (WHERE lag > 365) AS later, CAST(max(lag) AS INT) AS max_lag_days
FROM g GROUP BY ALL"""


def _quality(table: str, lat: str, lon: str, dataset: str) -> str:
    blank = lambda c: f"({c} IS NULL OR regexp_matches({c}, '^\\s*$'))"
    return f"""
SELECT '{dataset}' AS dataset, snapshot_file, count(*) AS rows,
  count(*) FILTER (WHERE cls = 'missing') AS missing, count(*) FILTER (WHERE cls = 'unreadable') AS unreadable,
  count(*) FILTER (WHERE cls = 'placeholder') AS placeholder,
  count(*) FILTER (WHERE cls = 'outside_box') AS outside_box, count(*) FILTER (WHERE cls = 'ok') AS ok
FROM (SELECT snapshot_file,
  CASE WHEN {blank(lat)} OR {blank(lon)} THEN 'missing'
       WHEN ({_num(lat)}) IS NULL OR ({_num(lon)}) IS NULL THEN 'unreadable'
       WHEN ({_num(lat)}) = 1 AND ({_num(lon)}) = 1 THEN 'placeholder'
       WHEN NOT coalesce((({_num(lat)}) BETWEEN 45.0 AND 46.1) AND (({_num(lon)}) BETWEEN -74.2 AND -73.2)
                AND NOT isnan({_num(lat)}) AND NOT isnan({_num(lon)}), false) THEN 'outside_box'
       ELSE 'ok' END AS cls
  FROM {table}) GROUP BY snapshot_file"""


COORDINATE_QUALITY_BY_SNAPSHOT = (_quality("crime_reports", "LATITUDE", "LONGITUDE", "crime")
                                  + " UNION ALL " +
                                  _quality("accident_reports", "LOC_LAT", "LOC_LONG", "accidents"))

JURISDICTION_LABEL_AUDIT = """
SELECT MRC AS mrc, count(*) AS rows,
       coalesce(regexp_matches(MRC, 'Montr[eé]al[ \\t\\n\\x0B\\f\\r]*\\(66'), false) AS kept
FROM accident_reports GROUP BY MRC"""

_WHOLE = lambda c: f"CASE WHEN regexp_matches({c}, '^\\s*[+-]?\\d+\\s*$') THEN TRY_CAST(regexp_replace({c}, '\\s', '', 'g') AS BIGINT) END"

VICTIM_COUNT_CONSISTENCY = f"""
SELECT snapshot_file, status, count(*) AS rows FROM (
  SELECT snapshot_file,
    CASE WHEN t IS NULL OR m IS NULL OR g IS NULL OR l IS NULL THEN 'unknown'
         WHEN t = m + g + l THEN 'consistent' ELSE 'inconsistent' END AS status
  FROM (SELECT snapshot_file, {_WHOLE('NB_VICTIMES_TOTAL')} AS t, {_WHOLE('NB_MORTS')} AS m,
               {_WHOLE('NB_BLESSES_GRAVES')} AS g, {_WHOLE('NB_BLESSES_LEGERS')} AS l
        FROM accident_reports))
GROUP BY ALL"""

_CRIME_PARSED = f"""
SELECT *, trim(CATEGORIE, ' ') AS p_categorie, trim(QUART, ' ') AS p_quart, trim(PDQ, ' ') AS p_pdq,
       {_date('DATE')} AS event_date, {_num('LATITUDE')} AS lat, {_num('LONGITUDE')} AS lon
FROM crime_reports"""

DEDUP_COLLISION_REPORT = _with(p=_CRIME_PARSED) + f"""
SELECT event_date, p_pdq AS pdq, lat, lon, p_categorie AS categorie,
       list_sort(list_distinct(list(p_quart) FILTER (WHERE p_quart IS NOT NULL))) AS shifts,
       count(*) AS raw_rows, min(p_quart) AS kept_quart
FROM p WHERE event_date IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND {_BOX}
GROUP BY event_date, p_pdq, lat, lon, p_categorie
HAVING count(DISTINCT p_quart) + max(CASE WHEN p_quart IS NULL THEN 1 ELSE 0 END) >= 2"""

QUARANTINE_REJECTED_CRIME = _with(p=_CRIME_PARSED) + f"""
SELECT _id, CATEGORIE, DATE, QUART, PDQ, X, Y, LONGITUDE, LATITUDE, snapshot_file, landed_at,
  CASE WHEN event_date IS NULL THEN 'bad_date'
       WHEN lat IS NULL OR lon IS NULL THEN 'bad_coordinates' ELSE 'outside_box' END AS reason
FROM p WHERE event_date IS NULL OR lat IS NULL OR lon IS NULL OR NOT ({_BOX})"""

QUARANTINE_REJECTED_ACCIDENTS = f"""
WITH p AS (SELECT *, {_date('DT_ACCDN')} AS event_date, {_num('LOC_LAT')} AS lat,
                  {_num('LOC_LONG')} AS lon FROM accident_reports)
SELECT NO_SEQ_COLL, GRAVITE, CD_MUNCP, MRC, DT_ACCDN, LOC_LAT, LOC_LONG, snapshot_file, landed_at,
  CASE WHEN event_date IS NULL THEN 'bad_date'
       WHEN lat IS NULL OR lon IS NULL THEN 'bad_coordinates'
       WHEN NOT ({_BOX}) THEN 'outside_box' ELSE 'other_jurisdiction' END AS reason
FROM p WHERE event_date IS NULL OR lat IS NULL OR lon IS NULL OR NOT ({_BOX})
   OR NOT coalesce(regexp_matches(MRC, 'Montr[eé]al[ \\t\\n\\x0B\\f\\r]*\\(66'), false)"""

UNLOCATED_CRIME_ALLOCATION = _with(c=CRIME_WITH_AREAS, p=_CRIME_PARSED) + f""",
ok AS (SELECT _id FROM p WHERE event_date IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND {_BOX}),
cur AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY _id ORDER BY landed_at DESC, snapshot_file DESC) = 1),
u AS (SELECT trim(PDQ, ' ') AS pdq, strftime(event_date, '%Y-%m') AS period FROM cur
      WHERE event_date IS NOT NULL AND _id NOT IN (SELECT _id FROM ok)),
x AS (SELECT pdq, borough_code, count(*) / sum(count(*)) OVER (PARTITION BY pdq) AS share
      FROM c WHERE pdq IS NOT NULL AND borough_code IS NOT NULL GROUP BY pdq, borough_code)
SELECT area_id, period, CAST(sum(l) AS BIGINT) AS located, sum(a) AS allocated FROM (
  SELECT borough_code AS area_id, strftime(event_date, '%Y-%m') AS period, 1 AS l, 0.0::DOUBLE AS a FROM c
  UNION ALL SELECT borough_code, period, 0, coalesce(share, 1.0)::DOUBLE FROM u LEFT JOIN x USING (pdq))
GROUP BY area_id, period"""

_CURRENT_ACCIDENTS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY NO_SEQ_COLL ORDER BY landed_at DESC, snapshot_file DESC) AS rn
  FROM accident_reports) WHERE rn = 1"""

STREET_COLLISION_RANKING = _with(cur=_CURRENT_ACCIDENTS) + """,
s AS (SELECT lower(regexp_replace(RUE_ACCDN, '^\\s+|\\s+$', '', 'g')) AS street,
             regexp_replace(GRAVITE, '^\\s+|\\s+$', '', 'g') AS g
      FROM cur WHERE coalesce(regexp_matches(MRC, 'Montr[eé]al[ \\t\\n\\x0B\\f\\r]*\\(66'), false))
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, street) AS INT) AS rank, street,
       count(*) AS collisions, count(*) FILTER (WHERE g IN ('Grave', 'Mortel')) AS severe
FROM s WHERE street IS NOT NULL AND street <> '' GROUP BY street
ORDER BY collisions DESC, street LIMIT 20"""

HOUR_WEEKDAY_COLLISION_PROFILE = _with(cur=_CURRENT_ACCIDENTS) + f""",
r AS (SELECT {_date('DT_ACCDN')} AS d, HEURE_ACCDN AS h,
             coalesce({_WHOLE('NB_BLESSES_GRAVES')}, 0) + coalesce({_WHOLE('NB_BLESSES_LEGERS')}, 0) AS inj
      FROM cur)
SELECT CAST(isodow(d) AS INT) AS weekday, CAST(substr(h, 1, 2) AS INT) AS hour,
       count(*) AS collisions, CAST(sum(inj) AS BIGINT) AS injured
FROM r WHERE d IS NOT NULL AND regexp_matches(h, '^\\d{{2}}:00:00-\\d{{2}}:59:00$')
  AND substr(h, 1, 2) = substr(h, 10, 2)
GROUP BY ALL"""


def _matches(points_sql: str, file_name: str, cols: str) -> str:
    return f"""
WITH cur AS ({points_sql}),
pts AS (SELECT row_number() OVER () AS id, * FROM cur),
{AREAS_CTE},
{EDGES_CTE},
{containment_ctes('pts', file_name)},
dim AS (SELECT ordinal, borough_code, borough_name FROM areas WHERE file_name = '{file_name}')
SELECT {cols}, inside.ordinal, dim.borough_code, dim.borough_name,
       CAST(row_number() OVER (PARTITION BY pts.id ORDER BY inside.ordinal) AS INT) AS match_rank
FROM pts JOIN inside USING (id) JOIN dim USING (ordinal)"""


POINT_AREA_ALL_MATCHES = _matches(CURATED_CRIME, "ref/boroughs.geojson",
                                  "event_date, pdq, lat, lon, categorie")

NEIGHBOURHOOD_MONTH_COUNTS = f"""
SELECT ordinal, borough_code AS code, borough_name AS name, strftime(event_date, '%Y-%m') AS period,
       count(*) AS crimes
FROM ({_matches(CURATED_CRIME, 'ref/neighbourhoods.geojson', 'event_date')}) GROUP BY ALL"""


def _first_code(points_sql: str, file_name: str, key: str) -> str:
    return f"""
WITH cur AS ({points_sql}),
pts AS (SELECT row_number() OVER () AS id, * FROM cur),
{AREAS_CTE},
{EDGES_CTE},
{containment_ctes('pts', file_name)},
first AS (SELECT id, min(ordinal) AS ordinal FROM inside GROUP BY id),
dim AS (SELECT ordinal, borough_code FROM areas WHERE file_name = '{file_name}')
SELECT {key}, dim.borough_code FROM pts LEFT JOIN first USING (id) LEFT JOIN dim USING (ordinal)"""


def _change(points_sql: str, dataset: str, key: str) -> str:
    on = " AND ".join(f"o.{k} IS NOT DISTINCT FROM n.{k}" for k in key.split(", "))
    return f"""
SELECT '{dataset}' AS dataset, o.borough_code AS old_code, n.borough_code AS new_code, count(*) AS events
FROM ({_first_code(points_sql, 'ref/boroughs.geojson', key)}) o
JOIN ({_first_code(points_sql, 'ref/boroughs-2025.geojson', key)}) n ON {on}
WHERE o.borough_code IS DISTINCT FROM n.borough_code GROUP BY ALL"""


BOUNDARY_CHANGE_IMPACT = (
    _change(CURATED_CRIME, "crime", "event_date, pdq, lat, lon, categorie")
    + " UNION ALL "
    + _change(CURATED_ACCIDENTS, "accidents", "event_date, cd_muncp, lat, lon, gravite"))

AREA_CATALOG = f"""
WITH {AREAS_CTE}
SELECT a.file_name AS source, a.ordinal, a.borough_code AS area_id, a.borough_name AS name,
       CASE WHEN a.file_name = 'ref/neighbourhoods.geojson'
            THEN json_extract_string(t.props, '$.borough') END AS parent,
       CAST(len(a.parts) AS INT) AS parts,
       CAST(list_sum(list_transform(a.parts, lambda p: len(p) - 1)) AS INT) AS holes,
       CAST(list_sum(list_transform(a.parts, lambda p: list_sum(list_transform(p, lambda r: len(r)))))
            AS BIGINT) AS vertices,
       b.fetched_at
FROM areas a JOIN typed t USING (file_name, ordinal) JOIN boundary_files b USING (file_name)"""

NEAR_REPEAT_CRIME_PAIRS = _with(c=CURATED_CRIME) + """,
p AS (SELECT row_number() OVER () AS id, * FROM c WHERE categorie IS NOT NULL)
SELECT a.categorie, strftime(least(a.event_date, b.event_date), '%Y') AS year, count(*) AS pairs
FROM p a JOIN p b ON a.categorie = b.categorie AND a.id < b.id
  AND b.event_date BETWEEN a.event_date - INTERVAL 14 DAY AND a.event_date + INTERVAL 14 DAY
WHERE sqrt(((b.lon - a.lon) * 78000.0::DOUBLE) ** 2 + ((b.lat - a.lat) * 111000.0::DOUBLE) ** 2) <= 200.0
GROUP BY ALL"""

NEAREST_AREA_FOR_UNASSIGNED = f"""
WITH cur AS ({CURATED_CRIME}),
pts AS (SELECT row_number() OVER () AS id, * FROM cur),
{AREAS_CTE},
{EDGES_CTE},
{containment_ctes('pts', 'ref/boroughs.geojson')},
out AS (SELECT * FROM pts WHERE id NOT IN (SELECT id FROM inside)),
alle AS (SELECT ordinal, e[1] AS x1, e[2] AS y1, e[3] AS x2, e[4] AS y2 FROM edges0
         WHERE file_name = 'ref/boroughs.geojson'),
d AS (
  SELECT o.id, a.ordinal,
         CASE WHEN (a.x2 - a.x1) * (a.x2 - a.x1) + (a.y2 - a.y1) * (a.y2 - a.y1) > 0
              THEN greatest(0.0, least(1.0, ((o.lon - a.x1) * (a.x2 - a.x1) + (o.lat - a.y1) * (a.y2 - a.y1))
                   / ((a.x2 - a.x1) * (a.x2 - a.x1) + (a.y2 - a.y1) * (a.y2 - a.y1)))) ELSE 0.0 END AS t,
         a.x1, a.y1, a.x2, a.y2, o.lon, o.lat
  FROM out o, alle a),
dist AS (SELECT id, ordinal,
                sqrt((lon - (x1 + t * (x2 - x1))) ** 2 + (lat - (y1 + t * (y2 - y1))) ** 2) AS dd FROM d),
best AS (SELECT id, arg_min(ordinal, (dd, ordinal)) AS nearest_ordinal, min(dd) AS distance_deg
         FROM dist GROUP BY id),
dim AS (SELECT ordinal, borough_code FROM areas WHERE file_name = 'ref/boroughs.geojson')
SELECT o.event_date, o.pdq, o.lat, o.lon, o.categorie, best.nearest_ordinal,
       dim.borough_code AS nearest_code, best.distance_deg
FROM out o JOIN best USING (id) LEFT JOIN dim ON dim.ordinal = best.nearest_ordinal"""

CURRENT_ACCIDENT_RECORDS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY NO_SEQ_COLL ORDER BY landed_at DESC, snapshot_file DESC) AS rn,
         CAST(count(DISTINCT snapshot_file) OVER (PARTITION BY NO_SEQ_COLL) AS INT) AS versions,
         min(landed_at) OVER (PARTITION BY NO_SEQ_COLL) AS first_landed_at
  FROM accident_reports) WHERE rn = 1"""

SNAPSHOT_DELTA_CRIME = """
WITH snap AS (SELECT snapshot_file, min(landed_at) AS first_landed_at, count(*) AS rows
              FROM crime_reports GROUP BY ALL),
rec AS (SELECT DISTINCT c._id, c.snapshot_file, s.first_landed_at,
               to_json(struct_pack(a := CATEGORIE, b := DATE, c := QUART, d := PDQ, e := X, f := Y,
                                   g := LONGITUDE, h := LATITUDE)) AS content
        FROM crime_reports c JOIN snap s USING (snapshot_file)),
prev AS (SELECT *, lag(content) OVER w AS prev_content, lag(1) OVER w AS seen
         FROM rec WINDOW w AS (PARTITION BY _id ORDER BY first_landed_at, snapshot_file))
SELECT s.snapshot_file, s.first_landed_at, s.rows,
       count(*) FILTER (WHERE seen IS NULL) AS new_records,
       count(*) FILTER (WHERE seen IS NOT NULL AND prev_content = content) AS unchanged,
       count(*) FILTER (WHERE seen IS NOT NULL AND prev_content <> content) AS changed
FROM snap s JOIN prev p USING (snapshot_file) GROUP BY ALL"""

READ_CURATED_MONTH_RANGE = f"""
SELECT * FROM ({CURATED_CRIME}) WHERE year || '-' || month BETWEEN '2019-03' AND '2020-06'"""

_ENVELOPE = """
SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS parsed
FROM portal_replies"""

_GOOD = f"""
SELECT *, parsed AND http_status = 200
          AND coalesce(TRY_CAST(json_extract_string(body, '$.success') AS BOOLEAN), false) AS good,
       CASE WHEN parsed AND json_type(body, '$.result.records') = 'ARRAY'
            THEN json_array_length(body, '$.result.records') END AS n
FROM ({_ENVELOPE})"""

SCAN_REPLY_DOCUMENTS = f"""
SELECT reply_id, parsed,
  CASE WHEN parsed THEN TRY_CAST(json_extract_string(body, '$.success') AS BOOLEAN) END AS success,
  CASE WHEN parsed THEN TRY_CAST(json_extract_string(body, '$.result.offset') AS BIGINT) END AS result_offset,
  CASE WHEN parsed THEN TRY_CAST(json_extract_string(body, '$.result.limit') AS BIGINT) END AS result_limit,
  CASE WHEN parsed THEN TRY_CAST(json_extract_string(body, '$.result.total') AS BIGINT) END AS result_total,
  CAST(n AS INT) AS n_records,
  CASE WHEN parsed THEN json_extract_string(body, '$.error.message') END AS error_message
FROM ({_GOOD})"""

PORTAL_PULL_AUDIT = f"""
WITH g AS ({_GOOD}),
r AS (SELECT *, row_number() OVER (PARTITION BY pull_id, request_offset, good
                                   ORDER BY fetched_at, reply_id) AS rn,
             TRY_CAST(json_extract_string(body, '$.result.total') AS BIGINT) AS total FROM g),
s AS (SELECT *, good AND rn = 1 AND n > 0 AND n < request_limit AND n < total - request_offset AS short
      FROM r)
SELECT pull_id, min(resource_id) AS resource_id, count(*) AS requests,
       count(*) FILTER (WHERE NOT good) AS failed, count(*) FILTER (WHERE good AND rn > 1) AS repeated,
       count(*) FILTER (WHERE short) AS short_pages,
       CAST(coalesce(sum(CASE WHEN short THEN least(request_limit, total - request_offset) - n END), 0)
            AS BIGINT) AS skipped_rows,
       CASE WHEN bool_or(good AND n = 0) THEN 'complete' ELSE 'stopped' END AS status
FROM s GROUP BY pull_id"""

_RECORD_FIELDS = f"""
good AS (SELECT * FROM ({_GOOD}) WHERE good),
recs AS (SELECT reply_id, pull_id, resource_id, request_offset, fetched_at,
                unnest(CAST(json_extract(body, '$.result.records') AS JSON[])) AS rec,
                generate_subscripts(CAST(json_extract(body, '$.result.records') AS JSON[]), 1) AS pos
         FROM good),
kv AS (SELECT reply_id, pull_id, resource_id, request_offset, fetched_at, pos, k AS raw,
              regexp_replace(lower(regexp_replace(k, '^\\s+|\\s+$', '', 'g')), '[^a-z0-9_]+', '_', 'g') AS key,
              json_extract_string(rec, '$."' || k || '"') AS value
       FROM recs, unnest(json_keys(rec)) AS t(k)),
per AS (SELECT reply_id, pull_id, resource_id, request_offset, fetched_at, pos,
               TRY_CAST(max(value) FILTER (WHERE key = '_id') AS BIGINT) AS record_id,
               coalesce(max(value) FILTER (WHERE key = 'categorie'), max(value) FILTER (WHERE key = 'gravite')) AS category,
               coalesce(max(value) FILTER (WHERE key = 'date'), max(value) FILTER (WHERE key = 'dt_accdn')) AS event_text,
               TRY_CAST(coalesce(max(value) FILTER (WHERE key = 'latitude'), max(value) FILTER (WHERE key = 'loc_lat')) AS DOUBLE) AS lat,
               TRY_CAST(coalesce(max(value) FILTER (WHERE key = 'longitude'), max(value) FILTER (WHERE key = 'loc_long')) AS DOUBLE) AS lon
        FROM kv GROUP BY ALL)"""

INGEST_PORTAL_PULL = f"""
WITH {_RECORD_FIELDS},
one AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY pull_id, record_id ORDER BY request_offset, pos, reply_id) AS rn
  FROM per) WHERE rn = 1)
SELECT one.pull_id, one.resource_id, p.dataset_name, one.record_id, one.category, one.event_text,
       one.lat, one.lon
FROM one LEFT JOIN portal_resources p USING (resource_id)"""

RESUME_PORTAL_PULL = f"""
WITH g AS ({_GOOD}),
last AS (SELECT pull_id, arg_max(good, (fetched_at, reply_id)) AS good,
                arg_max(request_offset, (fetched_at, reply_id)) AS resume_offset,
                arg_max(request_limit, (fetched_at, reply_id)) AS request_limit,
                arg_max(resource_id, (fetched_at, reply_id)) AS resource_id
         FROM g GROUP BY pull_id),
{_RECORD_FIELDS},
landed AS (SELECT pull_id, count(DISTINCT record_id) AS landed_records FROM per GROUP BY pull_id)
SELECT last.pull_id, resource_id, resume_offset, CAST(request_limit AS INT) AS request_limit,
       coalesce(landed_records, 0) AS landed_records
FROM last LEFT JOIN landed USING (pull_id) WHERE NOT last.good"""

AREA_GEOMETRY_PROFILE = """
WITH feats AS (
  SELECT file_name, unnest(fs) AS feat, generate_subscripts(fs, 1) - 1 AS position
  FROM (SELECT file_name, CAST(json_extract(body, '$.features') AS JSON[]) AS fs FROM boundary_files)),
g AS (SELECT file_name, CAST(position AS BIGINT) AS position,
             json_extract_string(feat, '$.geometry.type') AS gt,
             json_extract(feat, '$.geometry') AS geom,
             json_extract(feat, '$.geometry.coordinates') AS c FROM feats),
p AS (SELECT *, CASE gt WHEN 'Polygon' THEN [CAST(c AS DOUBLE[][][])]
                        WHEN 'MultiPolygon' THEN CAST(c AS DOUBLE[][][][]) END AS parts FROM g)
SELECT file_name, position, gt AS geometry_type,
  CAST(coalesce(len(parts), 0) AS INT) AS parts,
  CAST(coalesce(list_sum(list_transform(parts, lambda q: len(q))), 0) AS INT) AS rings,
  CAST(coalesce(list_sum(list_transform(parts, lambda q: list_sum(list_transform(q,
       lambda r: CASE WHEN r[1] <> r[len(r)] THEN 1 ELSE 0 END)))), 0) AS INT) AS unclosed_rings,
  CAST(coalesce(list_max(list_transform(flatten(flatten(parts)), lambda x: len(x))),
                CASE WHEN gt = 'Point' THEN json_array_length(c) END, 0) AS INT) AS max_ordinates,
  CASE WHEN gt IN ('Polygon', 'MultiPolygon') THEN 'ok'
       WHEN geom IS NULL OR json_type(geom) = 'NULL' OR gt IS NULL THEN 'no_geometry'
       ELSE 'unsupported_type' END AS status
FROM p"""

AREA_EVENT_DENSITY = f"""
WITH c AS ({CRIME_WITH_AREAS}),
{AREAS_CTE},
ring_area AS (
  SELECT file_name, ordinal, part, ring,
         abs(list_sum(list_transform(range(len(pts)), lambda i:
             pts[i + 1][1] * pts[((i + 1) % len(pts)) + 1][2]
             - pts[((i + 1) % len(pts)) + 1][1] * pts[i + 1][2]))) / 2.0 AS a
  FROM (SELECT file_name, ordinal, part, unnest(rings) AS pts, generate_subscripts(rings, 1) - 1 AS ring
        FROM (SELECT file_name, ordinal, unnest(parts) AS rings, generate_subscripts(parts, 1) - 1 AS part
              FROM areas WHERE file_name = 'ref/boroughs.geojson'))),
part_area AS (SELECT ordinal, part, sum(CASE WHEN ring = 0 THEN a ELSE 0 END)
                     - coalesce(sum(CASE WHEN ring > 0 THEN a END), 0) AS a
              FROM ring_area GROUP BY ALL),
area AS (SELECT ordinal, sum(a) AS area_sq_deg FROM part_area GROUP BY ordinal),
counts AS (SELECT borough_code, count(*) AS crimes FROM c WHERE borough_code IS NOT NULL GROUP BY ALL)
SELECT a.ordinal, a.borough_code, area.area_sq_deg, coalesce(counts.crimes, 0) AS crimes,
       coalesce(counts.crimes, 0) / area.area_sq_deg AS density
FROM areas a JOIN area USING (ordinal) LEFT JOIN counts USING (borough_code)
WHERE a.file_name = 'ref/boroughs.geojson' AND a.borough_code IS NOT NULL"""
