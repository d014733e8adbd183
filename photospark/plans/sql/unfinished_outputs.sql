-- inprogress_ outputs of runs whose latest attempt has not started.
WITH latest AS (SELECT run_id, max(attempt) AS attempt FROM run_commands GROUP BY run_id),
queued AS (SELECT c.run_id FROM run_commands c JOIN latest l USING (run_id, attempt) WHERE c.started_at IS NULL)
SELECT f.run_id, f.rel_path, f.size_bytes FROM run_files f
WHERE f.area = 'output' AND f.rel_path LIKE 'inprogress\_%' ESCAPE '\' AND f.run_id IN (SELECT run_id FROM queued)
