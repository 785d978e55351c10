"""DuckDB reference SQL for the feature CSV queries, used by tests to verify their results."""

from driftlens.plans.files_sql import CLASSES_CTE

_VALIDATED_LINES_CTE = r"""
cut AS (
    SELECT *, string_split(regexp_replace(line_text, '\r$', ''), ',') AS fields
    FROM (
        SELECT 'train' AS split, 2 AS leading_fields, * FROM train_lines
        UNION ALL
        SELECT 'test', 1, * FROM test_lines
    )
),
checked AS (
    SELECT *, CASE
        WHEN fields IS NULL OR fields = [''] THEN 'blank'
        WHEN fields[1] = 'image' THEN 'header'
        WHEN len(fields) <> leading_fields + 4096 THEN 'field_count'
        WHEN fields[1] = '' THEN 'no_image'
        WHEN split = 'train' AND NOT regexp_full_match(fields[2], '0*(\d?\d|1[01]\d|120)')
            THEN 'bad_label'
        WHEN NOT list_bool_and([
            regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND coalesce(isfinite(try_cast(field AS FLOAT)), false)
            FOR field IN fields[leading_fields + 1:]
        ]) THEN 'bad_value'
        ELSE 'good'
    END AS status
    FROM cut
),
samples AS (
    SELECT line_id, fields[1] AS image, fields[2]::INT AS label, fields[3:]::FLOAT[] AS features
    FROM checked
    WHERE split = 'train' AND status = 'good'
)"""

READ_TRAIN_CSV = f"WITH {_VALIDATED_LINES_CTE} SELECT * FROM samples"

READ_TEST_CSV = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT line_id, fields[1] AS image,
       [fields[64 * r + 2:64 * r + 65]::FLOAT[] FOR r IN range(64)] AS pixels
FROM checked
WHERE split = 'test' AND status = 'good'
"""

AUDIT_FEATURE_CSV = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT split, source_file, status, count(*) AS line_count, min(line_id) AS first_line_id
FROM checked
GROUP BY ALL
"""

TRAINING_SET_STATS = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT count(*) AS good_lines, 3 * count(*) AS samples, 4096 AS n_features,
       min(list_min(features)) AS min_value, max(list_max(features)) AS max_value,
       min(label) AS min_label, max(label) AS max_label,
       count(DISTINCT label)::INT AS distinct_labels
FROM samples
"""

LABEL_DISTRIBUTION = f"""
WITH {_VALIDATED_LINES_CTE}, {CLASSES_CTE}
SELECT label, class_name, count(line_id) AS line_count, count(DISTINCT image) AS image_names,
       count(line_id) / greatest(sum(count(line_id)) OVER (), 1) AS share
FROM classes LEFT JOIN samples USING (label)
GROUP BY label, class_name
"""

AUGMENT_ROTATIONS = f"""
WITH {_VALIDATED_LINES_CTE},
pixels AS (
    SELECT line_id, label, unnest(features) AS value, unnest(range(4096)) AS place FROM samples
)
SELECT line_id, 0 AS angle, label, features FROM samples
UNION ALL
SELECT line_id, 90, label, list(value ORDER BY place % 64 DESC, place) FROM pixels GROUP BY ALL
UNION ALL
SELECT line_id, 180, label, list(value ORDER BY place DESC) FROM pixels GROUP BY ALL
"""
