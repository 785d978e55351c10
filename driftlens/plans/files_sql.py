"""DuckDB reference SQL for the file queries, used by the tests to compute expected results."""

CLASSES_CTE = """
classes AS (
    SELECT (row_number() OVER (ORDER BY encode(class_name)) - 1)::INT AS label, *
    FROM (SELECT split_part(entry_path, '/', -1) AS class_name, entry_path FROM train_listing)
    WHERE NOT contains(class_name, '.')
)"""

_PICTURE_FILES_CTE = f"""{CLASSES_CTE},
pictures AS (
    SELECT 'train' AS split, class_name, label, file_path, file_bytes
    FROM image_files JOIN classes ON starts_with(file_path, entry_path || '/')
    WHERE ends_with(file_path, '.jpg')
    UNION ALL
    SELECT 'test', NULL, NULL, file_path, file_bytes
    FROM image_files
    WHERE regexp_full_match(file_path, 'data/test/[^./][^/]*[.]jpg')
)"""

CLASS_DICTIONARY = f"""
WITH {_PICTURE_FILES_CTE}
SELECT label, classes.class_name, count(file_path) AS files
FROM classes LEFT JOIN pictures USING (label)
GROUP BY ALL
"""

LABEL_TRAINING_FILES = f"""
WITH {_PICTURE_FILES_CTE}
SELECT file_path, split_part(file_path, '/', -1) AS image, class_name, label
FROM pictures
WHERE split = 'train'
"""

IMAGE_COUNTS = f"""
WITH {_PICTURE_FILES_CTE},
reported AS (
    SELECT split, class_name FROM pictures WHERE split = 'train'
    UNION VALUES ('train', '*'), ('test', '*'), ('*', '*')
)
SELECT r.split, r.class_name, count(file_path) AS files,
       coalesce(sum(octet_length(file_bytes)), 0)::BIGINT AS total_bytes
FROM reported r
LEFT JOIN pictures p ON r.split IN ('*', p.split) AND r.class_name IN ('*', p.class_name)
GROUP BY ALL
"""

PROGRESS_MILESTONES = f"""
WITH {_PICTURE_FILES_CTE},
numbered AS (
    SELECT split, file_path, count(*) OVER (PARTITION BY split) AS n,
           row_number() OVER (PARTITION BY split ORDER BY encode(file_path)) AS files_done
    FROM pictures
)
SELECT split, files_done, ((100 * files_done + n - 1) // n)::INT AS percent_done, file_path
FROM numbered
WHERE list_contains([j * n // 20 FOR j IN range(1, 21)], files_done)
"""
