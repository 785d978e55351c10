"""DuckDB reference SQL for the streaming queries, used by tests to verify their final results."""

from driftlens.plans.files_sql import CLASSES_CTE
from driftlens.plans.runs_sql import VALID_SCORES_CTE, EARLY_STOPPING_CTE

STREAM_CLASS_ARRIVALS = f"""
WITH {CLASSES_CTE}
SELECT changed_at::DATE AS change_day, class_name,
       count(*) FILTER (change_kind = 'put') AS puts,
       count(*) FILTER (change_kind = 'delete') AS deletes,
       coalesce(sum(octet_length(file_bytes)) FILTER (change_kind = 'put'), 0)::BIGINT AS put_bytes
FROM (SELECT DISTINCT * FROM file_changes)
JOIN classes ON starts_with(file_path, entry_path || '/')
WHERE change_kind IN ('put', 'delete') AND ends_with(file_path, '.jpg')
GROUP BY ALL
"""

STREAM_EARLY_STOPPING = (
    f"WITH {EARLY_STOPPING_CTE} SELECT * EXCLUDE (epochs_saved) FROM verdicts"
)

STREAM_LOG_LOSS = f"""
WITH {VALID_SCORES_CTE}
SELECT run_id, count(*) AS counted_rows, avg(loss) AS log_loss,
       avg((predicted = label)::INT) AS accuracy
FROM counted
GROUP BY run_id
"""
