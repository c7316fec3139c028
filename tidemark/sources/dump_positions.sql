-- Start position of each table-move dump.
SELECT path,
    TRY_CAST(NULLIF(regexp_extract(path, '/job_([0-9]+)/', 1), '') AS BIGINT) AS job_id,
    CASE WHEN contains(text, 'Log: ') THEN regexp_replace(regexp_extract(text, 'Log: ([^\r\n]*)', 1), '^\s+|\s+$', '', 'g') END AS log_file,
    TRY_CAST(regexp_replace(regexp_extract(text, 'Pos: ([^\r\n]*)', 1), '^\s+|\s+$', '', 'g') AS BIGINT) AS log_pos,
    CASE WHEN contains(text, 'GTID:') THEN regexp_replace(regexp_extract(text, 'GTID:([^\r\n]*)', 1), '^\s+|\s+$', '', 'g') END AS gtid
FROM position_files WHERE suffix(path, '/metadata')
