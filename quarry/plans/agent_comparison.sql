-- Per agent and env: episode count, completion rate, mean discounted return and a normal 95% interval.
WITH k AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY episode_id, step ORDER BY logged_at, reward NULLS FIRST) AS rn
        FROM episode_steps
    ) WHERE rn = 1
),
ag AS (SELECT episode_id, agent, count(*) AS c FROM k WHERE agent IS NOT NULL GROUP BY 1, 2),
en AS (SELECT episode_id, env, count(*) AS c FROM k WHERE env IS NOT NULL GROUP BY 1, 2),
e AS (
    SELECT episode_id, bool_or(done) AS completed, sum(pow(0.99, step) * coalesce(reward, 0)) AS ret
    FROM k GROUP BY episode_id
),
x AS (
    SELECT e.*, (SELECT first(agent ORDER BY c DESC, agent) FROM ag WHERE ag.episode_id = e.episode_id) AS agent,
           (SELECT first(env ORDER BY c DESC, env) FROM en WHERE en.episode_id = e.episode_id) AS env
    FROM e
)
SELECT agent, env, count(*) AS episodes, avg(CASE WHEN completed THEN 1.0 ELSE 0.0 END) AS completion_rate,
       avg(ret) AS mean_return, stddev_samp(ret) AS sd_return,
       avg(ret) - 1.96 * stddev_samp(ret) / sqrt(count(*)) AS ci_low,
       avg(ret) + 1.96 * stddev_samp(ret) / sqrt(count(*)) AS ci_high
FROM x GROUP BY agent, env
