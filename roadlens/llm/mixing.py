"""Mixing of sources to target weights by balanced sampling (the cube method).

Each source has a target of words. Its documents are taken whole: every one as often as the
target holds the source's size in full, and once more with the chance that is left. These
chances are settled by moves that keep the expected numbers of documents and of words. A
move takes three documents and shifts their chances along the one direction that changes
neither total, until one of them is in or out. Documents are settled in blocks of bounded
size; the few that each block leaves open meet in the next round. What remains at the end
is so small that the best of all its outcomes can be looked up.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.session import cut_lineage

from .texts import documents, word_count

LANDING = 14  # documents of each block held back for the end
UNITS = "doc_id long, source string, size long, copies long, chance double, blocks long"


def targets(sizes: dict[str | None, int], weights: Sequence[float], epochs: float, most: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources share ``epochs`` times all words by weight; ``weights`` repeat over the sources
    by name, a null name last. No target exceeds ``most`` times its source's size: what
    is above goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: dict[str | None, float] = {}
    while True:
        left = epochs * sum(sizes.values()) - sum(full.values())
        open_ = [s for s in names if s not in full]
        shares = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s: most * sizes[s] for s in open_ if shares[s] > most * sizes[s]}
        if not above:
            return full | shares
        full |= above


def fly(sizes: np.ndarray, chances: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Settle chances to 0 or 1, keeping their sum and the expected size; two at most stay open."""
    size, chance = sizes.tolist(), chances.tolist()
    waiting = [i for i in random.permutation(len(size)).tolist() if 0 < chance[i] < 1]
    draws = iter(random.random(len(waiting)).tolist())
    trio = [waiting.pop() for _ in range(min(3, len(waiting)))]
    while len(trio) == 3:
        a, b, c = (size[i] for i in trio)
        way = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        ahead = min((1 - chance[i]) / w if w > 0 else -chance[i] / w for i, w in zip(trio, way, strict=True) if w)
        back = min(chance[i] / w if w > 0 else (chance[i] - 1) / w for i, w in zip(trio, way, strict=True) if w)
        step = ahead if next(draws) * (ahead + back) < back else -back
        for i, w in zip(trio, way, strict=True):
            moved = chance[i] + step * w
            chance[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        trio = [i for i in trio if 0 < chance[i] < 1]
        while waiting and len(trio) < 3:
            trio.append(waiting.pop())
    return np.array(chance)


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Of all ways to settle a few documents, the one nearest to the expected size, then to their number."""
    ways = (np.arange(1 << len(sizes))[:, None] >> np.arange(len(sizes))) & 1
    words, number = np.abs(ways @ sizes - chances @ sizes), np.abs(ways.sum(axis=1) - chances.sum())
    return ways[np.lexsort((number, words))[0]].astype(float)


def settle(rows: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Settle the documents of one block; those of a source's only block are settled to the last."""
    rows = rows.sort_values(["size", "doc_id"], ignore_index=True)
    sizes, chances = rows["size"].to_numpy(), rows["chance"].to_numpy().copy()
    open_ = np.flatnonzero((chances > 0) & (chances < 1))
    # Sizes that about halve from one to the next can be added up to any total.
    steps = sizes[open_[-1]] / 2.0 ** np.arange(LANDING) if len(open_) else np.zeros(0)
    back = set(open_[np.minimum(np.searchsorted(sizes[open_], steps), len(open_) - 1)].tolist())
    back.update(open_[:max(0, min(LANDING, len(open_)) - len(back))].tolist())
    rest = np.array([i for i in open_.tolist() if i not in back], np.int64)
    name = zlib.crc32(f"{seed} {rows['source'].iloc[0]} {rows['doc_id'].min()}".encode())
    chances[rest] = fly(sizes[rest], chances[rest], np.random.default_rng(name))
    if rows["blocks"].iloc[0] <= 1:
        open_ = np.flatnonzero((chances > 0) & (chances < 1))
        chances[open_] = land(sizes[open_], chances[open_])
    return rows.assign(chance=chances)


def mix_sources(docs: DataFrame, weights: Sequence[float], epochs: float = 1.0, most: float = 2.0,
                seed: int = 0, block: int = 5_000) -> DataFrame:
    """How often to take each document so that every source comes near its target of words.

    Takes ``doc_id``, ``source`` and ``text``; returns ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (of its source) and ``copies``, which is at most ``most``
    rounded up. Rows that agree in doc_id and source count as one document. A null source is
    a source of its own, and a null text has no words. An empty table gives an empty result,
    and a rerun the same one. One row for each source passes through the driver.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    units = cut_lineage(sized.groupBy("doc_id", "source").agg(F.sum("size").alias("size")))
    totals = {r["source"]: (r["size"], r["n"]) for r in
              units.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()}
    goals = targets({s: size for s, (size, _) in totals.items()}, weights, epochs, most) if totals else {}
    rows = [(s, size, goals[s], goals[s] / size if size else 0.0, ceil(n / block)) for s, (size, n) in totals.items()]
    plan = spark.createDataFrame(rows, "name string, source_size long, target double, times double, blocks long")
    by_source = F.col("source").eqNullSafe(F.col("name"))
    waiting = units.join(plan, by_source).select(
        "doc_id", "source", "size", F.floor("times").alias("copies"),
        (F.col("times") - F.floor("times")).alias("chance"), "blocks")
    left, settled = max([r[-1] for r in rows], default=1), []
    while True:
        spread = F.pmod(F.xxhash64("doc_id", F.lit(left)), F.col("blocks"))
        done = cut_lineage(waiting.withColumn("part", spread).groupBy("source", "part").applyInPandas(
            lambda rows: settle(rows, seed).drop(columns="part"), UNITS))
        settled.append(done.filter("chance IN (0, 1)"))
        if left <= 1:
            break
        fewer = F.ceil(F.col("blocks") * (LANDING + 2) / block)
        waiting, left = done.filter("chance NOT IN (0, 1)").withColumn("blocks", fewer), ceil(left * (LANDING + 2) / block)
    taken = settled[0]
    for more in settled[1:]:
        taken = taken.unionByName(more)
    return taken.join(plan.drop("blocks"), by_source).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") + F.col("chance")).cast("long").alias("copies"))


def take_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` takes its document."""
    copies = mix.filter("copies > 0").select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "copies")
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & docs["source"].eqNullSafe(F.col("_source"))
    repeated = docs.join(copies.withColumnRenamed("copies", "_copies"), same)
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[docs[c] for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """One and a half epochs of all documents, the sources weighing 3, 1 and 2 in turns."""
    mix = mix_sources(documents(spark, folder, "doc_id", "source", "text"), weights=(3, 1, 2), epochs=1.5)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
