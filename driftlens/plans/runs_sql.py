"""DuckDB reference SQL for the training run queries, used by tests to verify their results."""

from driftlens.plans.files_sql import CLASSES_CTE

_SETTINGS_CTE = r"""
entries AS (
    SELECT run_id, entry.key AS name, arg_max(entry.type, entry.id) AS kind,
           arg_max_null(entry.value ->> '$', entry.id) AS text
    FROM run_settings,
         json_each(CASE WHEN json_valid(settings_json) THEN settings_json ELSE '{}' END) AS entry
    GROUP BY ALL
),
given AS (
    SELECT run_id,
           max(text) FILTER (name = 'HOME' AND kind = 'VARCHAR') AS home,
           max(text) FILTER (name = 'TRAIN_DATA_PATH' AND kind = 'VARCHAR') AS train,
           max(text) FILTER (name = 'TEST_DATA_PATH' AND kind = 'VARCHAR') AS test,
           max(text) FILTER (name = 'MODEL_PATH' AND kind = 'VARCHAR') AS model,
           max(text) FILTER (name = 'SUBMISSION_PATH' AND kind = 'VARCHAR') AS submission,
           max(try_cast(text AS BIGINT))
               FILTER (name = 'SEED' AND regexp_full_match(text, '[+-]?\d+')) AS seed
    FROM entries
    GROUP BY run_id
),
settings AS (
    SELECT run_id, seed IS NOT NULL AS is_valid, home || train || 'train.csv' AS train_file,
           home || test || 'test.csv' AS test_file, home || model AS model_folder,
           home || submission AS submission_folder, seed
    FROM run_settings LEFT JOIN (FROM given WHERE COLUMNS(*) IS NOT NULL) USING (run_id)
)"""

EARLY_STOPPING_CTE = """
judged AS (
    SELECT *, coalesce(valid_loss < least('inf'::DOUBLE, min(valid_loss) OVER earlier), false)
                  AS improved
    FROM (SELECT DISTINCT run_id, epoch, valid_loss FROM train_history)
    WINDOW earlier AS (
        PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
traced AS (
    SELECT run_id, epoch, improved,
           coalesce(max(epoch) FILTER (improved) OVER so_far, 0) AS best_epoch,
           min(valid_loss) FILTER (improved) OVER so_far AS best_loss
    FROM judged
    WINDOW so_far AS (PARTITION BY run_id ORDER BY epoch)
),
stopped AS (
    SELECT *, min(epoch) FILTER (epoch > best_epoch + 20) OVER (PARTITION BY run_id) AS stop_epoch
    FROM traced
),
verdicts AS (
    SELECT run_id, stop_epoch,
           max(best_epoch) FILTER (epoch <= coalesce(stop_epoch, epoch)) AS best_epoch,
           min(best_loss) FILTER (epoch <= coalesce(stop_epoch, epoch)) AS best_loss,
           count(*) FILTER (epoch > stop_epoch) AS epochs_saved, max(epoch) AS last_epoch
    FROM stopped
    GROUP BY run_id, stop_epoch
)"""

VALID_SCORES_CTE = """
proper AS (
    FROM holdout_scores
    WHERE len(probabilities) = 121 AND len([p FOR p IN probabilities IF p BETWEEN 0 AND 1]) = 121
),
counted AS (
    SELECT run_id, label, -ln(clipped[label + 1] / list_sum(clipped)) AS loss,
           list_position(probabilities, list_max(probabilities)) - 1 AS predicted
    FROM (
        SELECT *, [least(greatest(p::DOUBLE, 1e-15), 1 - 1e-15) FOR p IN probabilities] AS clipped
        FROM proper
    )
    WHERE label BETWEEN 0 AND 120
)"""

RESOLVE_RUN_SETTINGS = f"WITH {_SETTINGS_CTE} SELECT * FROM settings"

EPOCH_SCHEDULE = """
SELECT DISTINCT run_id, epoch, 0.03 - 0.0299 * (greatest(epoch - 2, 0) / 2999) AS learning_rate,
       0.9 + 0.099 * (greatest(epoch - 2, 0) / 2999) AS momentum
FROM train_history
WHERE epoch BETWEEN 1 AND 3000
"""

RUNNING_BEST_LOSS = f"WITH {EARLY_STOPPING_CTE} SELECT *, epoch - best_epoch AS epochs_since_best FROM traced"

EARLY_STOPPING = (
    f"WITH {EARLY_STOPPING_CTE} SELECT * EXCLUDE (last_epoch) FROM verdicts"
)

SELECT_BEST_RUNS = f"""
WITH {_SETTINGS_CTE}, {EARLY_STOPPING_CTE}
SELECT train_file, count(*) OVER (PARTITION BY train_file) AS candidates, run_id, model_folder,
       best_epoch, best_loss
FROM verdicts JOIN settings USING (run_id)
WHERE is_valid AND best_loss IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY train_file ORDER BY best_loss, run_id) = 1
"""

LOG_LOSS_BY_RUN = f"""
WITH {VALID_SCORES_CTE}
SELECT run_id, count(loss) AS counted_rows, all_rows - count(loss) AS skipped_rows,
       avg(loss) AS log_loss, avg((predicted = label)::INT) AS accuracy
FROM (SELECT run_id, count(*) AS all_rows FROM holdout_scores GROUP BY run_id)
LEFT JOIN counted USING (run_id)
GROUP BY run_id, all_rows
"""

LOG_LOSS_BY_CLASS = f"""
WITH {VALID_SCORES_CTE}, {CLASSES_CTE}
SELECT run_id, label, class_name, count(*) AS counted_rows,
       avg(CASE WHEN loss < 1e-9 THEN 0 ELSE loss END) AS log_loss,
       avg((predicted = label)::INT) AS recall
FROM counted JOIN classes USING (label)
GROUP BY ALL
"""

CONFUSION_COUNTS = f"""
WITH {VALID_SCORES_CTE}, {CLASSES_CTE}
SELECT run_id, truth.class_name AS true_class, guess.class_name AS predicted_class,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, truth.class_name) AS share
FROM counted
JOIN classes truth ON truth.label = counted.label
JOIN classes guess ON guess.label = counted.predicted
GROUP BY run_id, truth.class_name, guess.class_name
"""

WRITE_SUBMISSION_LINES = rf"""
WITH {VALID_SCORES_CTE}
SELECT run_id, image,
       CASE WHEN regexp_matches(image, '[,"\r\n]') THEN '"' || replace(image, '"', '""') || '"'
            ELSE image END
       || array_to_string([printf(',%.10e', p::DOUBLE) FOR p IN probabilities], '') AS csv_line
FROM proper
"""
