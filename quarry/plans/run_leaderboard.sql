-- The three best runs of each experiment by best evaluation accuracy, from the run summaries.
WITH m AS (
    SELECT run_id, experiment, tag, step, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, wall_time
    FROM metric_log
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, tag, step ORDER BY wall_time DESC, value DESC NULLS LAST) AS rn
    FROM m
),
kept AS (SELECT run_id, experiment, tag, step, value FROM ranked WHERE rn = 1),
experiment_counts AS (SELECT run_id, tag, experiment, count(*) AS c FROM kept GROUP BY run_id, tag, experiment),
experiments AS (
    SELECT run_id, tag, experiment FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, tag ORDER BY c DESC, experiment) AS rn FROM experiment_counts)
    WHERE rn = 1
),
agg AS (
    SELECT run_id, tag, count(*) AS points, max(step) AS last_step,
           CASE WHEN tag LIKE '%loss' THEN 'min' WHEN tag LIKE '%accuracy' THEN 'max' END AS goal,
           min(value) AS lo, max(value) AS hi, bool_or(value IS NULL) AS diverged
    FROM kept GROUP BY run_id, tag
),
best AS (SELECT run_id, tag, CASE goal WHEN 'min' THEN lo WHEN 'max' THEN hi END AS best_value FROM agg),
last_values AS (
    SELECT k.run_id, k.tag, k.value AS last_value FROM kept k JOIN agg a USING (run_id, tag) WHERE k.step = a.last_step
),
best_steps AS (
    SELECT k.run_id, k.tag, min(k.step) AS best_step
    FROM kept k JOIN best b USING (run_id, tag) WHERE k.value = b.best_value GROUP BY k.run_id, k.tag
),
summary AS (
    SELECT a.run_id, a.tag, e.experiment, CAST(a.points AS BIGINT) AS points, a.last_step, l.last_value, a.goal,
           b.best_value, s.best_step, a.diverged
    FROM agg a
    JOIN experiments e USING (run_id, tag)
    JOIN best b USING (run_id, tag)
    JOIN last_values l USING (run_id, tag)
    LEFT JOIN best_steps s USING (run_id, tag)
),
leaders AS (
    SELECT experiment,
           CAST(row_number() OVER (PARTITION BY experiment ORDER BY best_value DESC, best_step, run_id) AS INT) AS rank,
           run_id, best_value, best_step, diverged
    FROM summary WHERE tag = 'eval/accuracy' AND best_value IS NOT NULL
)
SELECT experiment, rank, run_id, best_value, best_step, diverged FROM leaders WHERE rank <= 3
