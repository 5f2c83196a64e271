"""What some of the queries return, stated in plain DuckDB SQL over the same tables.

These are written to be read, not to scale. The tests compare each with its query.
"""

_VALID_CELLS = """
WITH ranges(dtype, low, high) AS (
    VALUES ('uint8', 0, 255), ('uint16', 0, 65535), ('int16', -32768, 32767),
           ('uint32', 0, 4294967295), ('int32', -2147483648, 2147483647)
), rasters AS (
    SELECT h.*,
           CASE WHEN low IS NOT NULL
                     THEN if(trunc(nodata) BETWEEN low AND high, trunc(nodata), NULL)
                WHEN isinf(nodata) THEN NULL
                WHEN h.dtype = 'float32' THEN TRY_CAST(nodata AS FLOAT)::DOUBLE
                ELSE nodata END AS sentinel,
           coalesce(regexp_full_match(upper(trim(crs)),
                        'EPSG:(4326|4269|3857|5070|32[67](0[1-9]|[1-5][0-9]|60))')
                    AND width > 0 AND height > 0
                    AND isfinite(a + b + c + d + e + f) AND a * e != b * d, false) AS placed
    FROM raster_headers h LEFT JOIN ranges USING (dtype)
), valid AS (
    SELECT DISTINCT raster_id, band, px, py, value
    FROM raster_cells JOIN rasters USING (raster_id)
    WHERE band BETWEEN 1 AND band_count
      AND px BETWEEN 0 AND width - 1 AND py BETWEEN 0 AND height - 1
      AND isfinite(value) AND value IS DISTINCT FROM sentinel
)"""

BAND_STATISTICS_SQL = f"""{_VALID_CELLS}, bands AS (
    SELECT raster_id, width::BIGINT * height AS size, unnest(range(1, band_count + 1))::INT AS band
    FROM rasters
)
SELECT raster_id, band, count(value) AS n_valid,
       if(count(value) = 0, 0, count(value) / size) AS valid_share,
       min(value) AS value_min, max(value) AS value_max,
       avg(value) AS value_mean, stddev_pop(value) AS value_stddev
FROM bands LEFT JOIN valid USING (raster_id, band)
GROUP BY raster_id, band, size
"""

UNDECLARED_NODATA_SQL = f"""{_VALID_CELLS}, extremes AS (
    SELECT raster_id, min(value) AS lowest, max(value) AS highest
    FROM valid WHERE band = 1 GROUP BY raster_id
), border AS (
    SELECT raster_id, value AS candidate, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY raster_id) AS total
    FROM valid JOIN rasters USING (raster_id)
    WHERE band = 1 AND (px IN (0, width - 1) OR py IN (0, height - 1))
    GROUP BY raster_id, value
    QUALIFY row_number() OVER (PARTITION BY raster_id ORDER BY n DESC, value) = 1
)
SELECT raster_id, coalesce(total, 0)::BIGINT AS n_border, candidate, coalesce(n, 0) AS n_candidate,
       coalesce(5 * n >= total AND lowest < highest AND candidate IN (lowest, highest), false)
           AS suggested
FROM rasters LEFT JOIN border USING (raster_id) LEFT JOIN extremes USING (raster_id)
WHERE sentinel IS NULL
"""

OVERVIEW_PYRAMID_SQL = f"""{_VALID_CELLS}, levels AS (
    SELECT raster_id, layer,
           unnest(range(1, ceil(log2(greatest(width, height, 1)))::INT + 1))::INT AS level
    FROM rasters
), tallies AS (
    SELECT raster_id, layer, level, band, px >> level AS x, py >> level AS y, value, count(*) AS n
    FROM valid JOIN levels USING (raster_id) GROUP BY ALL
)
SELECT raster_id, level, band, x AS px, y AS py, sum(n)::BIGINT AS n_cells,
       if(layer = 'landcover', first(value ORDER BY n DESC, value), sum(value * n) / sum(n))
           AS value
FROM tallies GROUP BY raster_id, layer, level, band, x, y
"""

RETILE_CELLS_SQL = f"""{_VALID_CELLS}, tiles AS (
    SELECT *, unnest(range(0, width, 32)) AS x0
    FROM (SELECT *, unnest(range(0, height, 32)) AS y0 FROM rasters)
), sums AS (
    SELECT raster_id, px - px % 32 AS x0, py - py % 32 AS y0, count(*) AS n, sum(value) AS total,
           sum(value * (px % 32 + 2 * (py % 32) + 3 * band)) AS weighted
    FROM valid GROUP BY ALL
)
SELECT raster_id, (y0 // 32)::INT AS tile_row, (x0 // 32)::INT AS tile_col,
       least(32, width - x0)::INT AS width, least(32, height - y0)::INT AS height,
       if(placed, a * x0 + b * y0 + c, NULL) AS x_origin,
       if(placed, d * x0 + e * y0 + f, NULL) AS y_origin,
       coalesce(n, 0) AS n_valid, coalesce(total, 0) AS value_sum, coalesce(weighted, 0) AS moment
FROM tiles LEFT JOIN sums USING (raster_id, x0, y0)
"""

WARP_WORLD_MERCATOR_SQL = f"""{_VALID_CELLS}, worlds AS (
    SELECT *, abs(a) * width + abs(b) * height AS span_x,
           abs(d) * width + abs(e) * height AS span_y,
           6378137 * pi() AS east, 6378137 * ln(tan(pi() / 4 + radians(85.06) / 2)) AS north,
           2 * sqrt(east ** 2 + north ** 2)
             / sqrt((360 * width / span_x) ** 2 + (170.12 * height / span_y) ** 2) AS res
    FROM rasters
    WHERE placed AND upper(trim(crs)) IN ('EPSG:4326', 'EPSG:4269') AND span_x >= 360
), pixels AS (
    SELECT *, unnest(range(greatest(floor(2 * east / res + 0.5), 1)::INT)) AS x
    FROM (SELECT *, unnest(range(greatest(floor(2 * north / res + 0.5), 1)::INT)) AS y FROM worlds)
), sources AS (
    SELECT raster_id, x, y,
           degrees(((x + 0.5) * res - east) / 6378137) - c AS across,
           degrees(2 * atan(exp((north - (y + 0.5) * res) / 6378137)) - pi() / 2) - f AS up,
           floor((e * across - b * up) / (a * e - b * d) + 1e-9) AS px,
           floor((a * up - d * across) / (a * e - b * d) + 1e-9) AS py
    FROM pixels
)
SELECT raster_id, band, x::INT AS px, y::INT AS py, value
FROM sources JOIN valid USING (raster_id, px, py)
"""

KEY_COLLISIONS_SQL = """
SELECT split_part(path, '/', -1) AS record_key, count(*) AS n_files,
       count(DISTINCT content) AS n_contents, sum(octet_length(content))::BIGINT AS n_bytes,
       min(path) AS first_path, last(path ORDER BY modification_time, path) AS newest_path
FROM land_files GROUP BY record_key HAVING count(*) > 1
"""

PLAN_OUTPUT_NAMES_SQL = r"""
WITH names AS (
    SELECT path, split_part(path, '/', -1) AS name, ends_with(path, 'tif') AS selected,
           coalesce(nullif(regexp_extract(name, '3IMERG\.(\d{8})', 1), ''),
                    nullif(replace(regexp_extract(name, '\d{4}\.\d\d\.\d\d'), '.', ''), '')
           ) AS token
    FROM rain_files
), planned AS (
    SELECT *, if(token < '0001', NULL, try_strptime(token, '%Y%m%d')::DATE) AS file_date,
           if(selected, 'rainfall-wm-3IMERG.' || token, NULL) AS prefix
    FROM names
)
SELECT *, nullif(count(prefix) OVER (PARTITION BY prefix), 0) AS n_same_prefix FROM planned
"""

DESTINATION_URI_SQL = """
WITH schemes AS (
    SELECT DISTINCT request_id, dst_dir, strpos(dst_dir, '://') AS cut FROM warp_requests
), parts AS (
    SELECT request_id, if(cut > 0, lower(dst_dir[:cut - 1]), 'file') AS scheme,
           if(cut > 0, split_part(dst_dir[cut + 3:], '/', 1), '') AS host,
           if(cut > 0, dst_dir[cut + 3 + length(host):], dst_dir) AS directory
    FROM schemes
)
SELECT request_id,
       CASE WHEN scheme = 's3' AND host != '' THEN 's3'
            WHEN scheme = 'file' AND directory != '' THEN 'local' ELSE 'rejected' END AS sink,
       if(sink = 's3', host, NULL) AS bucket,
       CASE sink WHEN 's3' THEN ltrim(rtrim(directory, '/') || '/a.tif', '/')
                 WHEN 'local' THEN rtrim(directory, '/') || '/a.tif' END AS target
FROM parts
"""

UPLOAD_SESSIONS_SQL = """
WITH events AS (
    SELECT DISTINCT *, regexp_replace(path, '/?[^/]*$', '') AS folder FROM land_uploads
), marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY folder ORDER BY event_time)
                           + INTERVAL 6 HOUR AS opens
    FROM events
), numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY folder ORDER BY event_time) AS burst
    FROM marked
)
SELECT folder, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS n_events, count(DISTINCT path) AS n_paths,
       count(*) FILTER (WHERE event_type = 'delete') AS n_deletes,
       coalesce(sum(octet_length(content)), 0)::BIGINT AS n_bytes
FROM numbered GROUP BY folder, burst
"""
