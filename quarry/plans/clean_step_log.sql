-- First row per (episode, step) among rows with a reward.
SELECT episode_id, step, agent, env, action, reward, done, logged_at FROM (
    SELECT *, row_number() OVER (PARTITION BY episode_id, step ORDER BY logged_at, action, done, reward) AS rn
    FROM episode_steps WHERE reward IS NOT NULL
) WHERE rn = 1
