-- Distinct changes to the listed db.schema.table specs.
WITH d AS (
    SELECT DISTINCT ON (shard_id, log_file_idx, log_pos) *, (log_file_idx::BIGINT * 10000000000 + log_pos) AS k FROM row_changes
),
spec AS (
    SELECT string_split(x, '.') AS p
    FROM (SELECT unnest(string_split('billing.ledger.invoices_4, shop.public.orders ,billing.ledger.refunds_21', ',')) AS x)
),
w AS (SELECT DISTINCT p[1] || '_$$_' || p[2] AS db_name, p[3] AS table_name FROM spec)
SELECT cluster, shard_id, db_name, table_name, log_file_idx, log_pos, gtid_uuid, gtid_seq, txn_id, log_ts, op, row_key, status, amount_cents, note FROM d WHERE EXISTS (SELECT 1 FROM w WHERE w.db_name = d.db_name AND w.table_name = d.table_name)
