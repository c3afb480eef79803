"""Connection-probe analytics over ``probe_log`` (batch DataFrames).

Probe workers log one event per step of their loop.  Rows equal in
(run_id, worker_id, seq) are copies; each worker's events are taken in ``seq``
order whatever their arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

FAILURE_KINDS = ["open_failed", "connect_failed", "ping_failed", "start_read_failed",
                 "keepalive_failed", "check_failed"]
SUCCESS_KINDS = ["connected", "start_read", "check_ok"]

# Counter changes of each event kind.
DELTAS = {
    "ready": {"workers_ready": 1},
    "open_failed": {"errors": 1},
    "connect_failed": {"errors": 1},
    "ping_failed": {"errors": 1},
    "start_read_failed": {"errors": 1},
    "connected": {"connected": 1, "active": 1},
    "keepalive_failed": {"active": -1, "errors": 1},
    "check_failed": {"active": -1, "errors": 1},
}
COUNTERS = ["connected", "active", "errors", "restarts", "workers_ready"]
RESTART_COLS = ["cluster_id", "run_id", "worker_id", "ts", "old_start", "new_start"]


def distinct_events(probe_log: DataFrame) -> DataFrame:
    """One row per (run_id, worker_id, seq)."""
    return probe_log.dropDuplicates(["run_id", "worker_id", "seq"])


def delta(kind: Column, counter: str) -> Column:
    """Change of ``counter`` caused by an event of ``kind``."""
    expr = F.lit(0)
    for k, changes in DELTAS.items():
        if counter in changes:
            expr = F.when(kind == k, F.lit(changes[counter])).otherwise(expr)
    return expr


# Events per block of one worker's sequence numbers.  Ordered scans (restart
# detection) run per block, so a worker with a huge log is split across tasks;
# a small per-block summary carries state from one block into the next.
BLOCK_EVENTS = 1 << 20

# Seconds of one run's events per block of the outage scan (same scheme).
BLOCK_SECONDS = 900


def restart_detect(probe_log: DataFrame, across_reconnects: bool = False,
                   block_events: int = BLOCK_EVENTS) -> DataFrame:
    """Restarts seen by each worker: a start time differing from the remembered one.

    ``start_read`` sets the remembered start time; ``check_ok`` compares with it
    and, on a difference, reports a restart and remembers the new value.  Checks
    before a worker's first ``start_read`` are not compared.  With
    ``across_reconnects`` a ``start_read`` is compared too (except the first).
    Events carrying no start time are skipped.

    Because every compared event becomes the remembered value, the remembered
    value at an event is the start time of the worker's previous event.  The
    ordered scan is split into blocks of ``block_events`` sequence numbers: each
    block is a window partition of its own, and a per-block summary (the last
    start time and the number of start reads) gives every block the value and
    count carried in from the blocks before it.  No single task ever sorts a
    whole worker's log, however skewed the workers are.
    """
    keys = ["run_id", "worker_id", "block"]
    checks = (probe_log.filter(F.col("kind").isin("start_read", "check_ok") & F.col("server_start_ts").isNotNull())
              .withColumn("block", F.floor(F.col("seq") / F.lit(block_events)))
              .withColumn("is_read", (F.col("kind") == "start_read").cast("int")))
    ev = (checks.select("cluster_id", "run_id", "worker_id", "seq", "ts", "kind", "server_start_ts", "block",
                        "is_read")
          .dropDuplicates(["run_id", "worker_id", "seq"]))
    # The summary is insensitive to copies (copies share seq and start time), so
    # it is aggregated straight from the scan, combined before its shuffle.
    blocks = checks.groupBy(*keys).agg(F.max_by("server_start_ts", "seq").alias("last_start"),
                                       F.max("is_read").alias("has_read"))
    wb = Window.partitionBy("run_id", "worker_id").orderBy("block")
    carry = blocks.select(
        *keys,
        F.coalesce(F.max("has_read").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("read_before"),
        F.lag("last_start").over(wb).alias("carry_start"))
    w = Window.partitionBy(*keys).orderBy("seq")
    started = (ev.join(carry, keys, "inner")
               .withColumn("reads_in", F.sum("is_read").over(w))
               .filter((F.col("read_before") == 1) | (F.col("reads_in") >= 1)))
    # Within a block, the previous started event; the first event of a block
    # takes the last start time of the blocks before it (if a read came first).
    carried = F.when(F.col("read_before") == 1, F.col("carry_start"))
    prev = started.withColumn("old_start", F.coalesce(F.lag("server_start_ts").over(w), carried))
    compared = (F.col("kind") == "check_ok") if not across_reconnects else F.lit(True)
    hits = prev.filter(compared & F.col("old_start").isNotNull() & (F.col("old_start") != F.col("server_start_ts")))
    return hits.select("cluster_id", "run_id", "worker_id", "ts", "old_start",
                       F.col("server_start_ts").alias("new_start"))


def window_end(ts: Column, seconds: int = 15) -> Column:
    """End of the epoch-aligned ``seconds`` window holding ``ts``."""
    micros = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros).cast("long") * micros + micros)


def window_deltas(probe_log: DataFrame, restarts: DataFrame, seconds: int = 15) -> DataFrame:
    """Per (run_id, window_end): counter changes of the events in that window."""
    ev = distinct_events(probe_log).select("run_id", "ts", "kind")
    per_event = ev.select("run_id", window_end(F.col("ts"), seconds).alias("window_end"),
                          *[delta(F.col("kind"), c).alias(c) for c in COUNTERS if c != "restarts"],
                          F.lit(0).alias("restarts"))
    per_restart = restarts.select("run_id", window_end(F.col("ts"), seconds).alias("window_end"),
                                  *[F.lit(0).alias(c) for c in COUNTERS if c != "restarts"],
                                  F.lit(1).alias("restarts"))
    both = per_event.unionByName(per_restart)
    return both.groupBy("run_id", "window_end").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])


def cumulative_counters(deltas: DataFrame) -> DataFrame:
    """Running totals of window deltas per run, in window order."""
    w = Window.partitionBy("run_id").orderBy("window_end").rowsBetween(Window.unboundedPreceding, 0)
    return deltas.select("run_id", "window_end", *[F.sum(c).over(w).cast("bigint").alias(c) for c in COUNTERS])


def probe_metrics(probe_log: DataFrame, seconds: int = 15) -> DataFrame:
    """Each run's five cumulative counters at the end of every window with events."""
    return cumulative_counters(window_deltas(probe_log, restart_detect(probe_log), seconds))


def probe_run_totals(probe_log: DataFrame) -> DataFrame:
    """Each run's final counters, time span, worker count and restarts."""
    ev = distinct_events(probe_log)
    totals = ev.groupBy("run_id").agg(
        F.first("cluster_id", ignorenulls=True).alias("cluster_id"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_distinct("worker_id").cast("bigint").alias("workers"),
        *[F.sum(delta(F.col("kind"), c)).cast("bigint").alias(c) for c in COUNTERS if c != "restarts"])
    restarts = restart_detect(probe_log).groupBy("run_id").agg(F.count(F.lit(1)).alias("restarts"))
    out = totals.join(restarts, "run_id", "left")
    return out.select("run_id", "cluster_id", "first_ts", "last_ts", "workers", "connected", "active",
                      "errors", F.coalesce("restarts", F.lit(0)).cast("bigint").alias("restarts"),
                      "workers_ready")


def probe_error_breakdown(probe_log: DataFrame) -> DataFrame:
    """Failures per run and kind: count, workers affected, first and last time."""
    ev = distinct_events(probe_log.filter(F.col("kind").isin(*FAILURE_KINDS)))
    return ev.groupBy("run_id", "kind").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_distinct("worker_id").cast("bigint").alias("workers"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def server_start_history(probe_log: DataFrame) -> DataFrame:
    """Every distinct server start time probes observed, per cluster."""
    ev = distinct_events(probe_log.filter(
        F.col("kind").isin("start_read", "check_ok") & F.col("server_start_ts").isNotNull()))
    return ev.groupBy("cluster_id", "server_start_ts").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).cast("bigint").alias("observations"),
        F.count_distinct("run_id").cast("bigint").alias("runs"))


def probe_outages(probe_log: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Intervals during which no worker of a run reached the server.

    Events of a run are ordered by time; an outage is a maximal stretch of
    failure events with no successful connect, start-time read or check from
    any worker in between.  It starts at its first failure and ends at the next
    success (null if the run ends first).

    Stretches are numbered by a running count of successes.  The count runs per
    block of ``block_seconds`` of the run, offset by the successes of the
    earlier blocks (a small per-block summary), so a long or busy run is spread
    over many tasks instead of being sorted by one.
    """
    ev = (distinct_events(probe_log)
          .filter(F.col("kind").isin(*FAILURE_KINDS, *SUCCESS_KINDS))
          .withColumn("ok", F.col("kind").isin(*SUCCESS_KINDS).cast("int"))
          .withColumn("block", F.floor(F.unix_micros("ts") / F.lit(block_seconds * 1_000_000))))
    blocks = ev.groupBy("run_id", "block").agg(F.sum("ok").alias("block_oks"))
    wb = Window.partitionBy("run_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("run_id", "block", F.coalesce(F.sum("block_oks").over(wb), F.lit(0)).alias("oks_before"))
    w = (Window.partitionBy("run_id", "block").orderBy("ts", "worker_id", "seq")
         .rowsBetween(Window.unboundedPreceding, 0))
    ev = (ev.join(carry, ["run_id", "block"], "inner")
          .withColumn("stretch", F.col("oks_before") + F.sum("ok").over(w)))
    fails = ev.filter(F.col("ok") == 0).groupBy("run_id", "stretch").agg(
        F.first("cluster_id", ignorenulls=True).alias("cluster_id"),
        F.min("ts").alias("outage_start"), F.max("ts").alias("last_failure"),
        F.count(F.lit(1)).cast("bigint").alias("failures"),
        F.count_distinct("worker_id").cast("bigint").alias("workers_failing"))
    ends = ev.filter(F.col("ok") == 1).select("run_id", (F.col("stretch") - 1).alias("stretch"),
                                              F.col("ts").alias("outage_end"))
    out = fails.join(ends, ["run_id", "stretch"], "left")
    seconds = (F.unix_micros("outage_end") - F.unix_micros("outage_start")) / F.lit(1_000_000.0)
    return out.select("run_id", "cluster_id", "outage_start", "outage_end", "last_failure", "failures",
                      "workers_failing", seconds.alias("duration_seconds"))
