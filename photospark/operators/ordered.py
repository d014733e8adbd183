"""Running sums, row numbers and neighbours over long ordered sequences.

A window partitioned by a log puts the whole log into one task. Here the rows of
all sequences are sorted once by range, so that even a busy hour is spread over
tasks, and scanned in two passes. The first works within each batch of sorted
rows. What a batch hands on to the next one is a single row; these rows are
summed up and carried forward, and the second pass adds them. The result equals
a window over the whole sequence.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from photospark.session import materialize, ship_package


def _new_keys(columns: list[pa.Array]) -> np.ndarray:
    """Marks the rows whose key differs from the row before; the first row is one."""
    import pyarrow.compute as pc
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = False
    for column in columns:
        differs = pc.fill_null(pc.not_equal(column[1:], column[:-1]), False).to_numpy(zero_copy_only=False)
        null = column.is_null().to_numpy(zero_copy_only=False)
        new[1:] |= differs | (null[1:] != null[:-1])
    return new


def _take(column: pa.Array, at: np.ndarray, valid: np.ndarray) -> pa.Array:
    return column.take(pa.array(np.where(valid, at, 0), mask=~valid))


def _last_only(value: pa.Array, n: int) -> pa.Array:
    return pa.concat_arrays([pa.nulls(n - 1, value.type), value])


def _scan_batches(partition, sums, next_of, prev_of, last_of, names):
    def run(batches: Iterable[pa.RecordBatch]):
        part = TaskContext.get().partitionId() << 33
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            column = dict(zip(batch.schema.names, batch.columns))
            keys, at = [column[p] for p in partition], np.arange(n)
            start = np.maximum.accumulate(np.where(_new_keys(keys), at, 0))
            out = dict(column)
            for name in sums:
                value = column[f"_v_{name}"].to_numpy(zero_copy_only=False)
                total = np.cumsum(value)
                out[name] = pa.array(total - total[start] + value[start])
            out["_seq"] = pa.array(at - start + 1)
            for name, source in next_of.items():
                inside = np.append(start[1:] == start[:-1], False)
                out[name] = _take(column[source], at + 1, inside)
                out[f"_first_{name}"] = _last_only(column[source][:1], n)
            for name, source in prev_of.items():
                out[name] = _take(column[source], at - 1, at > start)
            for name, source in last_of.items():
                known = np.maximum.accumulate(np.where(column[source].is_valid().to_numpy(zero_copy_only=False), at, -1))
                before = np.append(-1, known[:-1])
                out[name] = _take(column[source], before, before >= start)
                out[f"_tail_{name}"] = _last_only(_take(column[source], known[-1:], known[-1:] >= start[-1:]), n)
            for p, key in zip(partition, keys):
                out[f"_first_{p}"] = _last_only(key[:1], n)
            out["_part"], out["_head"] = pa.array(np.full(n, part)), pa.array(start == 0)
            out["_begin"], out["_end"] = pa.array(at == 0), pa.array(at == n - 1)
            yield pa.RecordBatch.from_arrays([out[c] for c in names], names)
            part += 1
    return run


def running(df: DataFrame, partition: list[str], order: list[str], sums: dict[str, Column] | None = None,
            seq: str | None = None, next_of: dict[str, str] | None = None, prev_of: dict[str, str] | None = None,
            last_of: dict[str, str] | None = None) -> DataFrame:
    """Add ordered running values to ``df``; it is computed once and written to the shared folder.

    * ``sums``: name -> whole-number column; adds the running sum (current row
      included) over the ordered partition. NULL counts as 0.
    * ``seq``: adds the 1-based row number under that name.
    * ``next_of``: output name -> column; the column's value on the next row.
    * ``prev_of``: output name -> column; the column's value on the previous row.
    * ``last_of``: output name -> column; the last non-NULL value of the column
      on an earlier row (an as-of lookup).

    ``order`` must make rows unique within a partition for the results to be
    deterministic.
    """
    sums, next_of, prev_of, last_of = sums or {}, next_of or {}, prev_of or {}, last_of or {}
    ship_package(df.sparkSession)
    base = df.withColumns({f"_v_{n}": F.coalesce(c.cast("long"), F.lit(0)) for n, c in sums.items()}) if sums else df
    types = {f.name: f.dataType for f in base.schema}
    fields = {c: types[c] for c in df.columns} | dict.fromkeys([*sums, "_seq"], "long")
    for name, source in [*next_of.items(), *prev_of.items(), *last_of.items()]:
        fields[name] = types[source]
    fields |= {f"_first_{n}": types[s] for n, s in next_of.items()} | {f"_tail_{n}": types[s] for n, s in last_of.items()}
    fields |= {f"_first_{p}": types[p] for p in partition}
    fields |= {"_part": "long", "_head": "boolean", "_begin": "boolean", "_end": "boolean"}
    schema = df.select().schema
    for name, kind in fields.items():
        schema = schema.add(name, kind)
    keys = [*partition, *order]
    scanned = materialize(base.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(
        _scan_batches(partition, list(sums), next_of, prev_of, last_of, list(fields)), schema), "running")

    # One row for each batch: what it knows of its first and its last key.
    ends = scanned.where("_end")
    same_key = Window.partitionBy(*partition).orderBy("_part")
    every = Window.orderBy("_part")
    totals = {f"_t_{n}": F.sum(n).over(same_key) for n in [*sums, "_seq"]}
    totals |= {f"_t_{n}": F.last(f"_tail_{n}", ignorenulls=True).over(same_key) for n in last_of}
    ends = ends.select(*partition, *[c for c in ends.columns if c.startswith("_first_")], "_part", *[
        F.col(s).alias(f"_own_{n}") for n, s in prev_of.items()], *[c.alias(n) for n, c in totals.items()])
    follows, continues = F.lit(True), F.lit(True)
    for p in partition:
        follows &= F.lag(p).over(every).eqNullSafe(F.col(f"_first_{p}"))
        continues &= F.lead(f"_first_{p}").over(every).eqNullSafe(F.col(p))
    follows &= F.lag("_part").over(every).isNotNull()
    continues &= F.lead("_part").over(every).isNotNull()
    carried = [F.when(follows, F.lag(f"_t_{n}").over(every)).alias(f"_c_{n}") for n in [*sums, "_seq", *last_of]]
    carried += [F.when(follows, F.lag(f"_own_{n}").over(every)).alias(f"_c_{n}") for n in prev_of]
    carried += [F.when(continues, F.lead(f"_first_{n}").over(every)).alias(f"_c_{n}") for n in next_of]
    # Written, so that Spark knows how small the table is.
    carry = materialize(ends.select("_part", *carried), "running-carry")

    def since(name):
        return F.col(name) + F.when(F.col("_head"), F.coalesce(f"_c_{name}", F.lit(0))).otherwise(0)
    final = {n: since(n) for n in sums}
    if seq:
        final[seq] = since("_seq")
    final |= {n: F.when(F.col("_end"), F.col(f"_c_{n}")).otherwise(F.col(n)) for n in next_of}
    final |= {n: F.when(F.col("_begin"), F.col(f"_c_{n}")).otherwise(F.col(n)) for n in prev_of}
    final |= {n: F.coalesce(n, F.when(F.col("_head"), F.col(f"_c_{n}"))) for n in last_of}
    return scanned.join(carry, "_part").select(*[c for c in df.columns if c not in final], *[c.alias(n) for n, c in final.items()])
