-- DDL volume per cluster, day and operation type.
SELECT cluster, when_logged::DATE AS day, optype, count(*)::BIGINT AS entries, count(DISTINCT objname)::BIGINT AS objects,
       max(strlen(sql_src))::BIGINT AS max_sql_bytes, min(id) AS first_id, max(id) AS last_id
FROM ddl_ops GROUP BY ALL
