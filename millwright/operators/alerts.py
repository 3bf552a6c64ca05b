"""Alerts of all vendors against what followed them on the same machine.

An alert warns of an outcome when it falls in the outcome's look-back window.
Windows of one machine overlap and differ in length, so they are cut into whole
days, hours and minutes. Alerts look up the blocks that hold them; alerts and
windows are never paired on the machine alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import epoch_ms_to_timestamp, parse_utc_timestamp
from millwright.operators.lookback import event_blocks, range_blocks
from millwright.operators.normalize import labelled_outcomes

HOUR_MICROS = 3_600_000_000
BLOCK = ["machine_id", "level", "unit"]


def vendor_alerts(sensor_events: DataFrame, alert_readings: DataFrame) -> DataFrame:
    """``vendor``, ``code``, ``machine_id`` and ``at`` (microseconds) of every alert with all of them, readings in order included.

    Of a reading delivered repeatedly, the first delivery counts.
    """
    delivery = F.struct(F.col("machine_id"), F.col("event_type").alias("code"), parse_utc_timestamp("event_time").alias("time"))
    a = sensor_events.groupBy("event_id").agg(F.min_by(delivery, parse_utc_timestamp("ingestion_time")).alias("first"))
    a = a.select(F.lit("vendor_a").alias("vendor"), "first.code", "first.machine_id", F.unix_micros("first.time").alias("at"))
    b = alert_readings.select("readingId", F.col("alertCode").alias("code"), F.col("assetCode").alias("machine_id"), epoch_ms_to_timestamp("timestampMs").alias("time"))
    b = b.dropDuplicates(["readingId"]).select(F.lit("vendor_b").alias("vendor"), "code", "machine_id", F.unix_micros("time").alias("at"))
    return a.unionByName(b).dropna()


def windowed_outcomes(outcomes: DataFrame) -> DataFrame:
    """One row per outcome with a machine and a window: ``outcome_id``, ``machine_id``, ``opens`` and ``starts`` (microseconds), ``target``."""
    labelled = labelled_outcomes(outcomes).dropDuplicates(["outcome_id"])
    rows = labelled.select("outcome_id", "machine_id", F.unix_micros("window_start").alias("opens"), F.unix_micros("outcome_time").alias("starts"), "target")
    return rows.dropna(subset=["machine_id", "opens", "starts"])


def in_blocks(rows: DataFrame, blocks: Column) -> DataFrame:
    """The rows once for each of their time blocks, with the block's fields as columns."""
    return rows.select("*", F.explode(blocks).alias("block")).select(*rows.columns, "block.*")


def alert_precision(alerts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per ``vendor`` and ``code``: how often an alert warns of an outcome, how many it warns of, and how early.

    An alert counts once, with the earliest outcome that it warns of; so does an
    outcome with several alerts of a code.
    """
    windows = in_blocks(outcomes.select("outcome_id", "machine_id", "opens", "starts"), range_blocks(F.col("opens"), F.col("starts")))
    # Equal alerts at the same time share their answer.
    moments = alerts.groupBy("vendor", "code", "machine_id", "at").agg(F.count("*").alias("n"))
    placed = in_blocks(moments.withColumnRenamed("at", "alert_at"), event_blocks(F.col("alert_at")))

    # All windows that hold a whole block warn alike, so only the first outcome of each is kept.
    # Blocks far outnumber the outcomes that the planner sees, so they are merged and never broadcast.
    first = windows.groupBy(*BLOCK, "lo", "hi").agg(F.min("starts").alias("starts"))
    held = F.col("lo").isNull() | ((F.col("at") >= F.col("lo")) & (F.col("at") < F.col("hi")))
    followed = placed.join(first.hint("merge"), BLOCK).where(held).groupBy("vendor", "code", "machine_id", "alert_at", "n").agg(F.min("starts").alias("starts"))
    lead = F.col("n") * (F.col("starts") - F.col("alert_at")) / HOUR_MICROS
    followed = followed.groupBy("vendor", "code").agg(F.sum("n").alias("followed_alerts"), F.sum(lead).alias("lead_hours"))

    codes = placed.select("vendor", "code", *BLOCK, "at").distinct()
    warned = windows.hint("merge").join(codes, BLOCK).where(held).select("vendor", "code", "outcome_id").distinct()
    warned = warned.groupBy("vendor", "code").agg(F.count("*").alias("warned_outcomes"))

    report = moments.groupBy("vendor", "code").agg(F.sum("n").alias("alerts")).join(followed, ["vendor", "code"], "left").join(warned, ["vendor", "code"], "left")
    none = lambda name: F.coalesce(F.col(name), F.lit(0))
    return report.select(
        "vendor", "code", "alerts", none("followed_alerts").alias("followed_alerts"), (none("followed_alerts") / F.col("alerts")).alias("precision"),
        none("warned_outcomes").alias("warned_outcomes"), (F.col("lead_hours") / F.col("followed_alerts")).alias("avg_lead_hours"),
    )


def alert_sequences(alerts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per machine and day: the ``windows`` that open on it (``opens``, ``starts``, ``target``) and the ``moments`` (``at``, ``code``) until the last of them ends.

    Windows that open on the same day share their alerts, so a machine with many
    of both doesn't pair each of its windows with each of its alerts.
    """
    day = lambda micros: F.floor(micros / (24 * HOUR_MICROS))
    opened = outcomes.groupBy("machine_id", day(F.col("opens")).alias("opened")).agg(
        F.collect_list(F.struct("opens", "starts", "target")).alias("windows"), F.max("starts").alias("until")
    )
    last = day(F.col("until") - 1)
    spans = opened.where(last >= F.col("opened")).select("machine_id", "opened", "until", F.explode(F.sequence("opened", last)).alias("day"))
    moments = alerts.select("machine_id", "code", "at").distinct().withColumn("day", day(F.col("at")))
    inside = spans.hint("merge").join(moments, ["machine_id", "day"]).where("at < until")
    gathered = inside.groupBy("machine_id", "opened").agg(F.collect_list(F.struct("at", "code")).alias("moments"))
    none = F.array().cast("array<struct<at:bigint,code:string>>")
    return opened.join(gathered, ["machine_id", "opened"], "left").select("windows", F.coalesce("moments", none).alias("moments"))


def shown_patterns(sequences: DataFrame, patterns: list[tuple[str, ...]]) -> DataFrame:
    """How many adverse and harmless outcomes show each of the ``patterns``; without any, each single code.

    ``patterns`` must hold the endings of its members. Going back in time, the
    earliest end of every pattern is kept: an alert starts the patterns that
    begin with its code, and they end where the rest of them does. An outcome
    shows what ends within its window.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, held = batch["moments"].offsets.to_numpy(), batch["moments"].flatten()
            at, code = held.flatten()
            code = code.dictionary_encode()
            names, at, code = code.dictionary.to_pylist(), at.to_numpy(), code.indices.to_numpy()
            wanted = patterns or [(name,) for name in names]
            index = {pattern: i for i, pattern in enumerate([(), *wanted])}
            begun = [[pattern for pattern in wanted if pattern[0] == name] for name in names]
            begun = [(np.array([index[p] for p in own], int), np.array([index[p[1:]] for p in own], int)) for own in begun]
            shown = np.zeros((2, len(index)), np.int64)
            for row, windows in enumerate(batch["windows"].to_pylist()):
                own = slice(places[row] - places[0], places[row + 1] - places[0])
                latest_first = np.argsort(-at[own])
                times, codes = at[own][latest_first].tolist(), code[own][latest_first].tolist()
                ends, i = np.full(len(index), np.iinfo(np.int64).max), 0
                for window in sorted(windows, key=lambda w: -w["opens"]):
                    while i < len(times) and times[i] >= window["opens"]:
                        ends[0], started = times[i], []
                        while i < len(times) and times[i] == ends[0]:
                            whole, rest = begun[codes[i]]
                            started.append((whole, ends[rest]))
                            i += 1
                        for whole, end in started:
                            ends[whole] = end
                    shown[window["target"]] += ends < window["starts"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([list(p) for p in wanted], pa.list_(pa.string())), pa.array(shown[1, 1:]), pa.array(shown[0, 1:])], names=["pattern", "adverse", "harmless"]
            )

    counts = sequences.select("windows", "moments").mapInArrow(tally, "pattern array<string>, adverse long, harmless long")
    return counts.groupBy("pattern").agg(F.sum("adverse").alias("adverse_outcomes"), F.sum("harmless").alias("harmless_outcomes"))


def failure_sequences(sequences: DataFrame, min_share: float, max_length: int) -> DataFrame:
    """Ordered codes that at least ``min_share`` of the adverse outcomes show, and how many outcomes of either kind do.

    An outcome shows a pattern if its codes occur at ever later times, whatever
    lies between. Patterns grow by one code at a time, from those that are
    frequent without their first and without their last code.
    """
    targets = sequences.select(F.explode("windows.target").alias("target"))
    adverse, harmless = targets.agg(F.count_if(F.col("target") == 1), F.count_if(F.col("target") == 0)).first()
    shares = {"adverse_share": F.try_divide("adverse_outcomes", F.lit(adverse)), "harmless_share": F.try_divide("harmless_outcomes", F.lit(harmless))}
    frequent, longest, found = [], [], []
    for length in range(1, max_length + 1):
        grown = [start + end[-1:] for start in longest for end in longest if start[1:] == end[:-1]]
        if length > 1 and not grown:
            break
        counts = shown_patterns(sequences, frequent + grown).where(F.size("pattern") == length).withColumns(shares)
        rows = counts.where((F.col("adverse_outcomes") > 0) & (F.col("adverse_share") >= min_share)).collect()
        longest = [tuple(row["pattern"]) for row in rows]
        frequent += longest
        found += [(" > ".join(row["pattern"]), *row[1:]) for row in rows]
    return sequences.sparkSession.createDataFrame(found, "pattern string, adverse_outcomes long, harmless_outcomes long, adverse_share double, harmless_share double")
