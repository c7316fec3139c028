-- How long decisions trail the last branch, per cluster and decision day.
WITH t AS (SELECT cluster, txn_id, max(log_ts) AS last_ts FROM row_changes WHERE txn_id IS NOT NULL GROUP BY ALL),
c AS (SELECT cluster, txn_id, min(prepare_ts) AS decided_ts FROM commit_decisions WHERE prepare_ts IS NOT NULL GROUP BY ALL),
x AS (
    SELECT t.cluster, c.decided_ts::DATE AS day, (epoch_us(c.decided_ts) - epoch_us(t.last_ts)) / 1000000.0 AS delay_s
    FROM t JOIN c USING (cluster, txn_id)
)
SELECT cluster, day, count(*)::BIGINT AS txns, avg(delay_s) AS mean_delay_s, max(delay_s) AS max_delay_s,
       count(*) FILTER (WHERE delay_s > 60)::BIGINT AS late_txns
FROM x GROUP BY ALL
