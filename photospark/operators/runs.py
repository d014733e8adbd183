"""Run bookkeeping: resubmission plans and per-run reports.

``commands`` lists submissions ``(run_id, attempt, submitted_at, started_at,
args, model_sha256)``; ``files`` lists the run folders ``(run_id, area,
rel_path, size_bytes, modified_at)`` with ``area`` input or output, outputs
mirroring input paths and ``inprogress_<path>`` marking unfinished ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photospark.functions.logparse import duration_seconds

INPROGRESS = "inprogress_"


def run_key(args: str = "args", sha: str = "model_sha256") -> F.Column:
    """Identity of a run's configuration: its argument list and model checksum."""
    return F.struct(F.col(args).alias("args"), F.col(sha).alias("model_sha256"))


def queued_runs(commands: DataFrame) -> DataFrame:
    """Runs whose highest attempt has not started, with the previous attempt's key."""
    latest = (commands.groupBy("run_id")
              .agg(F.max_by(F.struct("attempt", "started_at", run_key().alias("key")), "attempt").alias("l"))
              .filter(F.col("l.started_at").isNull())
              .select("run_id", F.col("l.attempt").alias("attempt"), F.col("l.key").alias("key")))
    earlier = (commands.join(latest.select("run_id", F.col("attempt").alias("_latest")), "run_id")
               .filter(F.col("attempt") < F.col("_latest"))
               .groupBy("run_id")
               .agg(F.max_by(run_key(), "attempt").alias("prev_key")))
    return latest.join(earlier, "run_id", "left")


def resume_plan(commands: DataFrame, files: DataFrame) -> DataFrame:
    """Inputs each queued run still has to process, with the reason.

    Unchanged key: inputs without a finished output of the same path
    ('unfinished'; an ``inprogress_`` output is not finished). Changed key:
    every input ('changed'); no earlier attempt: every input ('new').
    """
    q = queued_runs(commands).withColumn(
        "reason", F.when(F.col("prev_key").isNull(), F.lit("new"))
        .when(F.col("prev_key") == F.col("key"), F.lit("unfinished"))
        .otherwise(F.lit("changed")))
    inputs = (files.filter(F.col("area") == "input").select("run_id", "rel_path").distinct()
              .join(q.select("run_id", "reason"), "run_id"))
    done = files.filter(F.col("area") == "output").select("run_id", "rel_path").distinct()
    unfinished = (inputs.filter(F.col("reason") == "unfinished")
                  .join(done, ["run_id", "rel_path"], "left_anti"))
    redo = inputs.filter(F.col("reason") != "unfinished")
    return unfinished.unionByName(redo).select("run_id", "rel_path", "reason")


def resume_check(commands: DataFrame, files: DataFrame, resumed: DataFrame) -> DataFrame:
    """What a resumption did with each input of the queued runs.

    ``files`` lists the run folders before the resumption, ``resumed`` after it.
    A planned input is ``done`` when it has a new output, else ``missing``. Of
    the others, an output written again is ``redone``, one that is gone
    ``lost``, and one left alone ``kept``. ``leftover`` marks inputs with an
    unfinished output.
    """
    inputs = (files.filter("area = 'input'").select("run_id", "rel_path")
              .join(queued_runs(commands).select("run_id"), "run_id", "left_semi"))
    plan = resume_plan(commands, files).select("run_id", "rel_path", F.lit(True).alias("planned"))

    def outputs(listing, name):
        return listing.filter("area = 'output'").groupBy("run_id", "rel_path").agg(
            F.max(F.struct("modified_at")).alias(name))
    after = outputs(resumed, "after")
    left = after.filter(F.col("rel_path").startswith(INPROGRESS)).select(
        "run_id", F.substring("rel_path", len(INPROGRESS) + 1, 1 << 30).alias("rel_path"), F.lit(True).alias("leftover"))
    by = ["run_id", "rel_path"]
    rows = (inputs.join(plan, by, "left").join(outputs(files, "before"), by, "left")
            .join(after, by, "left").join(left, by, "left"))
    planned = F.coalesce("planned", F.lit(False))
    new = F.col("after").isNotNull() & (F.col("before").isNull() | F.coalesce(
        F.col("before.modified_at") < F.col("after.modified_at"), F.lit(False)))
    outcome = (F.when(planned & new, "done").when(planned, "missing").when(new, "redone")
               .when(F.col("after").isNull(), "lost").otherwise("kept"))
    return rows.select("run_id", "rel_path", planned.alias("planned"), outcome.alias("outcome"),
                       F.coalesce("leftover", F.lit(False)).alias("leftover"))


def unfinished_outputs(commands: DataFrame, files: DataFrame) -> DataFrame:
    """``inprogress_`` outputs of queued runs: what a resume must replace."""
    q = queued_runs(commands).select("run_id")
    return (files.filter((F.col("area") == "output") & F.col("rel_path").startswith(INPROGRESS))
            .join(q, "run_id", "left_semi").select("run_id", "rel_path", "size_bytes"))


def new_run_keys(commands: DataFrame) -> DataFrame:
    """The run key each queued run will be resumed with (to record for next time)."""
    q = queued_runs(commands)
    return q.select("run_id", "attempt", F.col("key.args").alias("args"),
                    F.col("key.model_sha256").alias("model_sha256"))


def run_report(files: DataFrame, latest_logs: DataFrame, spans: DataFrame,
               pdf_files: DataFrame, pdf_estimates: DataFrame) -> DataFrame:
    """One report row per run of the folder listing."""
    runs = files.select("run_id").distinct()
    counts = files.groupBy("run_id").agg(
        F.count(F.when(F.col("area") == "input", 1)).alias("n_inputs"),
        F.count(F.when(F.col("area") == "output", 1)).alias("n_outputs"),
        F.coalesce(F.sum(F.when(F.col("area") == "output", F.col("size_bytes"))), F.lit(0)).alias("output_bytes"))
    per_file = pdf_estimates.groupBy("source").agg(F.count(F.lit(1)).alias("_n"))
    objects = (pdf_files.select("source", "run_id").join(per_file, "source")
               .groupBy("run_id").agg(F.sum("_n").alias("objects")))
    logs = latest_logs.select("run_id", F.col("log_file").alias("latest_log"))
    span = spans.select(F.col("log_file").alias("latest_log"), "started", "finished", "wall_s", "status")
    out = (runs.join(logs, "run_id", "left").join(span, "latest_log", "left")
           .join(counts, "run_id", "left").join(objects, "run_id", "left"))
    return out.select(
        "run_id", "latest_log", "started", "finished",
        duration_seconds("started", "finished").alias("wall_s"),
        F.coalesce("status", F.lit("error")).alias("status"),
        F.coalesce("n_inputs", F.lit(0)).cast("long").alias("n_inputs"),
        F.coalesce("n_outputs", F.lit(0)).cast("long").alias("n_outputs"),
        F.coalesce("output_bytes", F.lit(0)).cast("long").alias("output_bytes"),
        F.coalesce("objects", F.lit(0)).cast("long").alias("objects"))
