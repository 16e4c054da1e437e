"""Packing token sequences: patterns of document lengths that fill a sequence.

The lengths of all pieces make a histogram with one bin per token count. Short
patterns of lengths that fill a sequence exactly are fitted to it by
non-negative least squares; their rounded repeats take most pieces, and best
fit packs what is left. Only the histogram, whose size the sequence length
bounds, is solved in one place; pieces find their places in Spark.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspan.llm.texts import map_chunks
from vitalspan.llm.tokens import TokenizerFile

#: Pieces of one length that are numbered in one task, about.
NUMBERED_TOGETHER = 100_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenize_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Token pieces of every text: its ids, then `end_id`, in at most `size` each.

    A longer document is cut so that only its first piece may be shorter.
    `ids_crc32` is the CRC-32 of the ids as little-endian unsigned 32-bit
    numbers. Null and empty texts are one piece, the end id.
    """
    file = TokenizerFile(tokenizer)

    def start():
        encode = file.encoder()

        def cut(ids: list, texts: list) -> dict[str, list]:
            out: dict[str, list] = {c.split()[0]: [] for c in PIECES.split(", ")}
            for doc, text in zip(ids, texts, strict=True):
                tokens = array("I", encode(text) if text else ())
                tokens.append(end_id)
                first = (len(tokens) - 1) % size + 1
                bounds = [0, *range(first, len(tokens) + 1, size)]
                for piece, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    row = (doc, piece, low, high - low, zlib.crc32(tokens[low:high].tobytes()))
                    for column, value in zip(out.values(), row, strict=True):
                        column.append(value)
            return out

        return cut

    return map_chunks(docs.select("doc_id", "text"), start, PIECES)


def _candidate_patterns(counts: np.ndarray) -> np.ndarray:
    """Patterns of one to three present lengths that sum to the full size.

    Rows of three lengths, padded with 0. Of the many triples, each smallest
    length is tried with a few evenly spread partners.
    """
    size = len(counts) - 1
    low = np.arange(size // 2 + 1)
    rows = [np.stack([low, size - low, 0 * low], axis=1)]
    smallest = np.arange(1, size // 3 + 1)
    for share in np.linspace(0, 1, 9):
        middle = (smallest + share * ((size - smallest) // 2 - smallest)).astype(int)
        rows.append(np.stack([smallest, middle, size - smallest - middle], axis=1))
    patterns = np.unique(np.sort(np.concatenate(rows), axis=1), axis=0)
    present = (counts > 0) | (np.arange(size + 1) == 0)
    return patterns[present[patterns].all(axis=1)]


def _fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: repeats whose lengths match the histogram.

    Multiplicative updates keep every repeat count at zero or above.
    """
    wanted = counts.astype(float)
    wanted[0] = 0

    def spread(repeats: np.ndarray) -> np.ndarray:
        made = np.zeros(len(counts))
        for column in patterns.T:
            made += np.bincount(column, repeats, len(counts))
        made[0] = 0
        return made

    repeats = np.full(len(patterns), wanted.sum() / max(1, 2 * len(patterns)))
    goal = wanted[patterns].sum(axis=1)
    for _ in range(steps):
        repeats *= goal / np.maximum(spread(repeats)[patterns].sum(axis=1), 1e-9)
    return repeats


def plan_sequences(counts: list[int]) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences follow each.

    `counts[n]` pieces have length n, up to the sequence size. Every piece is
    placed exactly once.
    """
    left = np.array(counts, np.int64)
    size = len(left) - 1
    plan: Counter[tuple[int, ...]] = Counter()
    if size > 1 and left.sum():
        patterns = _candidate_patterns(left)
        repeats = np.floor(_fit_repeats(patterns, left)).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable"):
            if not repeats[i]:
                break
            uses = Counter(int(n) for n in patterns[i] if n)
            times = min(int(repeats[i]), *(int(left[n]) // k for n, k in uses.items()))
            if times:
                plan[tuple(sorted(uses.elements(), reverse=True))] += times
                for n, k in uses.items():
                    left[n] -= k * times
    # Best fit, longest first: many equal pieces go into equal gaps at once.
    gaps: dict[int, Counter] = defaultdict(Counter)
    for length in range(size, 0, -1):
        rest = int(left[length])
        for gap in range(length, size):
            while rest and gaps[gap]:
                pattern, free = gaps[gap].popitem()
                fit = gap // length
                if rest >= fit:
                    times, fit = min(free, rest // fit), fit
                else:
                    times, fit = 1, rest
                gaps[gap - fit * length][pattern + (length,) * fit] += times
                if free > times:
                    gaps[gap][pattern] += free - times
                rest -= times * fit
            if not rest:
                break
        fit = size // length
        if rest >= fit:
            gaps[size - fit * length][(length,) * fit] += rest // fit
        if rest % fit:
            gaps[size - rest % fit * length][(length,) * (rest % fit)] += 1
    for patterns_left in gaps.values():
        plan.update(patterns_left)
    return sorted(plan.items(), reverse=True)


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length: first rank, first sequence and offset of its runs of pieces."""
    runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    used: Counter[int] = Counter()
    sequence = 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            runs[length].append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return {length: tuple(np.array(rows).T) for length, rows in runs.items()}


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Place pieces into sequences: adds `sequence_id` and `offset`.

    `pieces` has a `length` from 1 to `size` in every row. Offsets in a
    sequence follow one another without gaps. An empty input gives no rows.
    """
    spark = pieces.sparkSession
    pieces = pieces.checkpoint()
    groups = max(1, pieces.count() // NUMBERED_TOGETHER)
    order = [c for c in pieces.columns if c != "length"]
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = salted.groupBy("length", "salt").agg(F.count("*").alias("n")).checkpoint()
    counts = [0] * (size + 1)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `size` rows
        counts[row["length"]] = row["n"]
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank"))
    among = Window.partitionBy("length", "salt").orderBy(*order)
    ranked = (
        salted.withColumn("rank_in_salt", F.row_number().over(among) - 1)
        .join(starts, ["length", "salt"])
        .select(*pieces.columns, (F.col("first_rank") + F.col("rank_in_salt")).alias("rank"))
    )
    names = ranked.columns
    places = spark.sparkContext.broadcast(_places(plan_sequences(counts)))

    def start():
        def place(*columns: list) -> dict[str, list]:
            out = dict(zip(names, columns, strict=True))
            sequences, offsets = [], []
            for length, rank in zip(out["length"], out.pop("rank"), strict=True):
                first, sequence, offset = places.value[length]
                run = np.searchsorted(first, rank, "right") - 1
                sequences.append(int(sequence[run] + rank - first[run]))
                offsets.append(int(offset[run]))
            return out | {"sequence_id": sequences, "offset": offsets}

        return place

    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return map_chunks(ranked, start, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents into as few sequences of `size` tokens as the fit finds.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset. Repeated rows are packed once each; null ids stay null; other
    columns are ignored.
    """
    return pack_pieces(tokenize_pieces(docs, tokenizer, size, end_id), size)
