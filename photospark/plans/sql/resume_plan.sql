-- Input files each queued resubmission still has to process, and why.
WITH latest AS (
  SELECT run_id, max(attempt) AS attempt FROM run_commands GROUP BY run_id
), queued AS (
  SELECT c.run_id, c.attempt, c.args, c.model_sha256 FROM run_commands c JOIN latest l USING (run_id, attempt)
  WHERE c.started_at IS NULL
), prev AS (
  SELECT q.run_id, arg_max(c.args, c.attempt) AS args, arg_max(c.model_sha256, c.attempt) AS sha
  FROM queued q JOIN run_commands c ON c.run_id = q.run_id AND c.attempt < q.attempt
  GROUP BY q.run_id
), reasons AS (
  SELECT q.run_id,
         CASE WHEN p.run_id IS NULL THEN 'new'
              WHEN p.args = q.args AND p.sha = q.model_sha256 THEN 'unfinished'
              ELSE 'changed' END AS reason
  FROM queued q LEFT JOIN prev p USING (run_id)
), inputs AS (
  SELECT DISTINCT f.run_id, f.rel_path, r.reason FROM run_files f JOIN reasons r USING (run_id)
  WHERE f.area = 'input'
)
SELECT run_id, rel_path, reason FROM inputs i
WHERE reason <> 'unfinished'
   OR NOT EXISTS (SELECT 1 FROM run_files o WHERE o.run_id = i.run_id AND o.area = 'output' AND o.rel_path = i.rel_path)
