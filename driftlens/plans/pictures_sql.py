"""DuckDB reference SQL for some of the image queries, used by tests to verify their results."""

_PIXELS_CTE = """
pictures AS (
    FROM gray_images
    WHERE height >= 1 AND width >= 1 AND len(gray) = height::BIGINT * width
      AND len([g FOR g IN gray IF g BETWEEN 0 AND 255]) = len(gray)
),
pixels AS (
    SELECT image_id, height, width, place // width AS r, place % width AS c, g,
           sign(g::BIGINT * height * width - level_sum) AS side_of_mean
    FROM (
        SELECT image_id, height, width, list_sum(gray)::BIGINT AS level_sum, unnest(gray) AS g,
               unnest(range(len(gray))) AS place
        FROM pictures
    )
)"""

_TAPS_CTE = """
targets AS (
    SELECT image_id, place, (place // 64 + 0.5e0) * height / 64 - 0.5 AS y,
           (place % 64 + 0.5e0) * width / 64 - 0.5 AS x, unnest(range(4)) AS tap
    FROM (SELECT image_id, height, width, unnest(range(4096)) AS place FROM pictures)
),
taps AS (
    SELECT image_id, place, floor(y)::BIGINT + tap // 2 AS r, floor(x)::BIGINT + tap % 2 AS c,
           (1 - abs(y - r)) * (1 - abs(x - c)) AS weight
    FROM targets
)"""

_RESIZED_CTE = f"""{_PIXELS_CTE}, {_TAPS_CTE},
resized AS (
    SELECT image_id, place, sum(g * weight) AS level
    FROM taps JOIN pixels USING (image_id, r, c)
    GROUP BY ALL
)"""

FEATURES_SOBEL = f"""
WITH {_PIXELS_CTE}, {_TAPS_CTE},
along_rows AS (
    SELECT image_id, r, c, lead(g) OVER line - lag(g) OVER line AS step,
           lead(g) OVER line + 2 * g + lag(g) OVER line AS blur
    FROM pixels
    WINDOW line AS (PARTITION BY image_id, r ORDER BY c)
),
edges AS (
    SELECT image_id, r, c, lead(step) OVER line + 2 * step + lag(step) OVER line AS gx,
           lead(blur) OVER line - lag(blur) OVER line AS gy
    FROM along_rows
    WINDOW line AS (PARTITION BY image_id, c ORDER BY r)
)
SELECT image_id, list(strength::FLOAT ORDER BY place) AS features
FROM (
    SELECT image_id, place,
           sum(coalesce(sqrt((gx * gx + gy * gy) / 2) / 1020, 0) * weight) AS strength
    FROM taps JOIN edges USING (image_id, r, c)
    GROUP BY ALL
)
GROUP BY ALL
"""

FEATURES_RESIZE = f"""
WITH {_RESIZED_CTE}
SELECT image_id, list((level / 255)::FLOAT ORDER BY place) AS features FROM resized GROUP BY ALL
"""

FEATURES_BINARY = f"""
WITH {_RESIZED_CTE}
SELECT image_id, list((level > mean)::FLOAT ORDER BY place) AS features
FROM (SELECT *, avg(level) OVER (PARTITION BY image_id) AS mean FROM resized)
GROUP BY ALL
"""

FEATURES_EQUALIZE = f"""
WITH {_RESIZED_CTE}
SELECT image_id, list(share::FLOAT ORDER BY place) AS features
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY image_id ORDER BY floor(level + 0.5)) AS share
    FROM resized
)
GROUP BY ALL
"""

IMAGE_STATS = f"""
WITH {_PIXELS_CTE}
SELECT image_id, min(g) AS min_level, max(g) AS max_level, avg(g) AS mean_level,
       stddev_pop(g) AS std_level, count(*) FILTER (side_of_mean < 0) AS below_mean,
       count(*) FILTER (side_of_mean = 0) AS at_mean,
       count(*) FILTER (side_of_mean > 0) AS above_mean
FROM pixels
GROUP BY image_id
"""

OTSU_THRESHOLD = f"""
WITH {_PIXELS_CTE},
splits AS (
    SELECT image_id, g, sum(count(*)) OVER darker AS n0, sum(sum(g)) OVER darker AS s0,
           sum(count(*)) OVER picture AS n, sum(sum(g)) OVER picture AS s
    FROM pixels
    GROUP BY image_id, g
    WINDOW picture AS (PARTITION BY image_id), darker AS (PARTITION BY image_id ORDER BY g)
)
SELECT image_id, g AS threshold, (n - n0)::BIGINT AS bright_pixels
FROM (SELECT *, s * n0 - s0 * n AS gap FROM splits)
QUALIFY 1 = row_number() OVER (
    PARTITION BY image_id ORDER BY gap * gap * 1000000000 // greatest(n0 * (n - n0), 1) DESC, g
)
"""

COOCCURRENCE_COUNTS = f"""
WITH {_PIXELS_CTE},
reaching AS (
    SELECT image_id, g // 32 AS here, unnest([0, 1, 2, 3]) AS direction,
           r + unnest([0, 1, 1, 1]) AS r, c + unnest([1, 1, 0, -1]) AS c
    FROM pixels
)
SELECT image_id, direction, band_a, band_b, count(*) AS pairs
FROM (
    SELECT image_id, direction, unnest([here, g // 32]) AS band_a, unnest([g // 32, here]) AS band_b
    FROM reaching JOIN pixels USING (image_id, r, c)
)
GROUP BY ALL
"""

DILATE_FOREGROUND = f"""
WITH {_PIXELS_CTE},
widened AS (
    SELECT *, bool_or(side_of_mean <= 0) OVER (
        PARTITION BY image_id, r ORDER BY c ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING
    ) AS near
    FROM pixels
),
grown AS (
    SELECT *, bool_or(near) OVER (
        PARTITION BY image_id, c ORDER BY r ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING
    ) AS covered
    FROM widened
)
SELECT image_id, count(*) FILTER (side_of_mean <= 0) AS foreground_pixels,
       count(*) FILTER (covered) AS mask_pixels, list(covered::INT ORDER BY r, c) AS mask
FROM grown
GROUP BY image_id
"""
