"""Common table expressions (CTEs) shared by the DuckDB reference queries."""


def build_sql(*parts: str) -> str:
    """Build a SQL statement from CTEs followed by a final ``SELECT``."""
    return f"WITH RECURSIVE {','.join(parts[:-1])} {parts[-1]}"


LINES_CTE = r"""
lines AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(time_of_day, '\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
             THEN try_strptime(time_of_day, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS time_of_day,
        CASE WHEN isfinite(total_minutes) THEN total_minutes END AS total_minutes),
        time_of_day AS time_text
    FROM od_lines),
usable AS (
    FROM lines
    WHERE meshblock_id IS NOT NULL AND centre_name IS NOT NULL
      AND time_of_day IS NOT NULL AND total_minutes IS NOT NULL)
"""

MATRIX_COLUMNS = "meshblock_id, centre_name, stop_id, time_of_day, total_minutes"

FASTEST_CTE = f"""{LINES_CTE},
fastest AS (
    SELECT {MATRIX_COLUMNS}, count(*) OVER (PARTITION BY meshblock_id, centre_name, time_of_day) AS n_lines
    FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY meshblock_id, centre_name, time_of_day ORDER BY total_minutes, stop_id NULLS LAST) = 1)
"""

DEPARTURES_CTE = """
departures AS (
    SELECT TIMESTAMP '2019-11-04 07:00:00' + INTERVAL (slot) MINUTE AS time_of_day FROM range(121) slots(slot))
"""

CELLS_CTE = f"""{FASTEST_CTE}, {DEPARTURES_CTE},
cells AS (
    SELECT {MATRIX_COLUMNS} FROM fastest
    WHERE total_minutes <= 30 AND time_of_day IN (FROM departures) AND centre_name IN (SELECT centrename FROM centres)),
pairs AS (
    SELECT meshblock_id, centre_name, min(total_minutes) AS min_time, avg(total_minutes) AS mean_time, count(*) AS n
    FROM cells GROUP BY ALL),
served AS (SELECT DISTINCT meshblock_id, time_of_day FROM cells)
"""

HOMES_CTE = """
homes AS (SELECT mb_code16 AS meshblock_id, district, coalesce(dwelling, 0) AS dwelling FROM meshblocks),
sizes AS (SELECT meshblock_id, sum(dwelling)::BIGINT AS dwellings FROM homes WHERE meshblock_id IS NOT NULL GROUP BY 1),
totals AS (SELECT district, sum(dwelling)::BIGINT AS total_dwelling FROM homes WHERE district IS NOT NULL GROUP BY ALL)
"""

WINDOWS_CTE = """
windows AS (
    SELECT DISTINCT *, strftime(start_time, '%H:%M') || '-' || strftime(end_time, '%H:%M') AS label
    FROM scenarios WHERE isfinite(waiting_minutes))
"""

SCENARIO_PREDICATE = "time_of_day BETWEEN start_time AND end_time AND total_minutes <= 30 - waiting_minutes"


def build_service_areas_sql(matrix: str) -> str:
    """Build the service area query for a relation with one row per meshblock, centre and departure."""
    return f"""
    SELECT meshblock_id, centre_name, count(*) AS n, max(total_minutes) AS max_time, min(total_minutes) AS min_time,
           start_time, end_time, waiting_minutes, label
    FROM {matrix} JOIN windows ON {SCENARIO_PREDICATE}
    WHERE centre_name IN (SELECT centrename FROM centres)
    GROUP BY ALL"""


AREAS_CTE = (
    f"{FASTEST_CTE}, {WINDOWS_CTE}, areas AS ({build_service_areas_sql('fastest')})"
)

MEMBERS_CTE = """
members AS (
    SELECT centrename AS centre_name, 'Any' AS centre_type FROM centres
    UNION SELECT centrename, 'Strategic' FROM centres WHERE contains(centretype, 'Strategic')
    UNION SELECT centrename, 'Metro' FROM centres WHERE contains(centretype, 'Metro'))
"""

SUMMARY_CTE = f"""{AREAS_CTE}, {MEMBERS_CTE}, {HOMES_CTE},
type_access AS (
    SELECT DISTINCT meshblock_id, label, centre_type, waiting_minutes FROM areas JOIN members USING (centre_name)),
sums AS (
    SELECT district, label, centre_type, waiting_minutes, sum(dwelling)::BIGINT AS dwelling_with_access,
           total_dwelling, false AS is_region
    FROM type_access JOIN homes USING (meshblock_id) JOIN totals USING (district) GROUP BY ALL
    UNION ALL
    SELECT 'Greater Region', label, centre_type, waiting_minutes, sum(dwelling)::BIGINT,
           (SELECT coalesce(sum(total_dwelling), 0)::BIGINT FROM totals), true
    FROM type_access JOIN homes USING (meshblock_id) GROUP BY label, centre_type, waiting_minutes),
summary AS (
    SELECT * EXCLUDE (is_region), dwelling_with_access / nullif(total_dwelling, 0) AS access_percentage, is_region
    FROM sums)
"""

SERVICE_DAYS_CTE = r"""
patterns AS (
    SELECT *, unnest(generate_series(
        try_strptime(start_date, '%Y%m%d'), try_strptime(end_date, '%Y%m%d'), INTERVAL 1 DAY))::DATE AS service_date
    FROM calendar WHERE regexp_full_match(start_date, '\d{8}') AND regexp_full_match(end_date, '\d{8}')),
weekly AS (
    SELECT service_id, service_date FROM patterns
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1),
exceptions AS (
    SELECT service_id, try_strptime(service_date, '%Y%m%d')::DATE AS day, exception_type
    FROM calendar_dates WHERE regexp_full_match(service_date, '\d{8}') AND day IS NOT NULL),
service_days AS (
    (FROM weekly UNION SELECT service_id, day FROM exceptions WHERE exception_type = 1)
    EXCEPT SELECT service_id, day FROM exceptions WHERE exception_type = 2)
"""


def _time_to_seconds_sql(column: str) -> str:
    seconds_expr = " + ".join(
        f"split_part({column}, ':', {i})::BIGINT * {60 ** (3 - i)}" for i in (1, 2, 3)
    )
    return rf"CASE WHEN regexp_full_match({column}, '([0-3]?\d|4[0-7]):[0-5]\d:[0-5]\d') THEN {seconds_expr} END"


STOP_TIMES_CTE = f"""
calls AS (
    SELECT DISTINCT *, {_time_to_seconds_sql("arrival_time")} AS arrival_s, {_time_to_seconds_sql("departure_time")} AS departure_s
    FROM stop_times),
stops AS (SELECT DISTINCT stop_id FROM stop_times)
"""

RIDES_CTE = f"""{SERVICE_DAYS_CTE}, {STOP_TIMES_CTE},
runs AS (
    SELECT *, (service_date - DATE '2019-11-04') * 86400 AS midnight_s FROM trips JOIN service_days USING (service_id)
    WHERE service_date BETWEEN DATE '2019-11-03' AND DATE '2019-11-04'),
rides AS (
    SELECT service_date, trip_id, a.stop_sequence AS from_sequence, b.stop_sequence AS to_sequence,
           a.stop_id AS from_stop, b.stop_id AS to_stop,
           midnight_s + a.departure_s AS dep_s, midnight_s + b.arrival_s AS arr_s
    FROM runs JOIN calls a USING (trip_id) JOIN calls b USING (trip_id)
    WHERE b.stop_sequence > a.stop_sequence AND b.arrival_s >= a.departure_s)
"""

POINTS_CTE = """
origin_points AS (FROM origins WHERE isfinite(x) AND isfinite(y)),
stop_points AS (FROM destinations WHERE isfinite(x) AND isfinite(y)),
positions AS (
    SELECT meshblock_id, arg_min(x, oid) AS x, arg_min(y, oid) AS y
    FROM origin_points WHERE meshblock_id IS NOT NULL GROUP BY ALL)
"""

DISTANCE_EXPR = "sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))"

SNAPS_CTE = f"""{POINTS_CTE},
snaps AS (
    SELECT a.x, a.y, node_id, {DISTANCE_EXPR} AS distance_m
    FROM (SELECT x, y FROM origin_points UNION SELECT x, y FROM stop_points) a
    JOIN nodes b ON b.x BETWEEN a.x - 501 AND a.x + 501 AND {DISTANCE_EXPR} <= 500
    QUALIFY row_number() OVER (PARTITION BY a.x, a.y ORDER BY distance_m, node_id) = 1),
home_nodes AS (SELECT meshblock_id, node_id FROM origins JOIN snaps USING (x, y) WHERE meshblock_id IS NOT NULL),
centre_nodes AS (SELECT centrename, node_id FROM destinations JOIN snaps USING (x, y) WHERE centrename IS NOT NULL)
"""

EDGES_CTE = """
edges AS (
    SELECT from_node, to_node, ceil(length_m / 1.25)::BIGINT AS edge_s
    FROM walk_edges WHERE isfinite(length_m) AND length_m >= 0)
"""


def build_walks_cte(sources_sql: str, limit_s: int) -> str:
    """Build the ``walks`` CTE: shortest walk times up to ``limit_s`` from the IDs selected by ``sources_sql``."""
    return f"""{EDGES_CTE},
walks(source, node, walk_s) USING KEY (source, node) AS (
    SELECT DISTINCT id, id, 0::BIGINT FROM ({sources_sql}) sources(id)
    UNION ALL
    SELECT w.source, to_node, min(w.walk_s + edge_s)
    FROM walks w JOIN edges ON from_node = w.node
    LEFT JOIN recurring.walks known ON known.source = w.source AND known.node = to_node
    WHERE w.walk_s + edge_s < coalesce(known.walk_s, {limit_s + 1})
    GROUP BY w.source, to_node)
"""


def build_components_cte(nodes_sql: str) -> str:
    """Build the ``components`` CTE: each ID with the smallest ``nodes_sql`` ID that reaches it via ``links(a, b)``."""
    return f"""
components(id, least_id) USING KEY (id) AS (
    SELECT id, id FROM ({nodes_sql}) members(id)
    UNION ALL
    SELECT b, min(c.least_id)
    FROM components c JOIN links ON a = c.id LEFT JOIN recurring.components known ON known.id = b
    WHERE known.id IS NULL OR c.least_id < known.least_id
    GROUP BY b)
"""
