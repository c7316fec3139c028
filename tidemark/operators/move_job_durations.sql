-- Phase times of every move job.
WITH d AS (SELECT DISTINCT * FROM move_job_log),
g AS (
    SELECT job_id,
        min(logged_at) FILTER (WHERE status = 'not_started') AS started_at,
        min(logged_at) FILTER (WHERE status = 'caught_up') AS caught_up_at,
        min(logged_at) FILTER (WHERE status = 'renamed') AS renamed_at,
        min(logged_at) FILTER (WHERE status = 'rerouted') AS rerouted_at,
        arg_max(status, seq) AS final_status
    FROM d GROUP BY job_id
)
SELECT job_id, started_at, caught_up_at, renamed_at, rerouted_at,
       (epoch_us(caught_up_at) - epoch_us(started_at)) / 1000000.0 AS catchup_s,
       (epoch_us(renamed_at) - epoch_us(caught_up_at)) / 1000000.0 AS fence_s,
       (epoch_us(rerouted_at) - epoch_us(renamed_at)) / 1000000.0 AS reroute_s,
       final_status
FROM g
