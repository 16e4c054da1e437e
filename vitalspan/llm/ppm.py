"""Language-model scoring by prediction by partial matching (PPM).

The model is a trie of byte contexts, which run on from one word into the next:
up to ORDER bytes predict the next one. A byte that a context has not seen escapes to the next shorter
context, which then leaves out the bytes the longer one knows. A text's score
is the sum of its code lengths. Each byte that a context has seen gives half a
count to the escape.

Texts go in blocks. A block lists its distinct words and byte contexts once;
these meet the counts of the whole corpus in Spark, and only their values come
back to the block, so no task has to hold the model.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspan.llm.texts import map_chunks, utf8
from vitalspan.session import run_folder

ORDER = 5
#: UTF-8 bytes of text in a block, about.
BLOCK = 16 << 20
#: UTF-8 bytes of text whose contexts a task holds at once, about.
SLICE = 2 << 20
#: Grams whose costs are worked out together, about.
GROUP = 250_000
#: Values that a task packs at once on their way back to the blocks.
ANSWERS = 2_000_000
#: The token that ends a text; no word holds a line end.
END = b"\n"

#: Holds for the keys of words, which are hashes; the other keys are grams.
IS_WORD = "key < 0"


def _words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words of a text and the end token."""
    return [*utf8(text).lower().split(), END]


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte behind its context, as a number, and the bytes per text."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    start = bytes(ORDER)
    raw = np.frombuffer(b"".join(part for text in texts for part in (start, text)), np.uint8).astype(np.int64)
    numbers = raw[: len(raw) - ORDER].copy()
    for i in range(1, ORDER + 1):
        numbers = numbers << 8 | raw[i : len(raw) - ORDER + i]
    # Leave out the bytes that only start the next text.
    ends = np.cumsum(sizes + ORDER) - ORDER
    wanted = np.ones(len(numbers), bool)
    for i in range(ORDER):
        wanted[ends[:-1] + i] = False
    return numbers[wanted], sizes


class _GramCounts:
    """Distinct grams of the texts added, and how often each was learned."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting: dict[bool, list[bytes]] = {True: [], False: []}
        self.size = {True: 0, False: 0}

    def add(self, text: bytes, learn: bool) -> None:
        self.waiting[learn].append(text)
        self.size[learn] += len(text)
        if self.size[learn] > SLICE:
            self._count(learn)

    def _count(self, learn: bool) -> None:
        grams, counts = np.unique(_grams(self.waiting[learn])[0], return_counts=True)
        self.parts.append((grams, counts * learn))
        self.waiting[learn], self.size[learn] = [], 0

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        for learn, texts in self.waiting.items():
            if texts:
                self._count(learn)
        grams, place = np.unique(np.concatenate([grams for grams, _ in self.parts]), return_inverse=True)
        return grams, np.bincount(place, np.concatenate([counts for _, counts in self.parts])).astype(np.int64)


def _hashes(words: list[bytes]) -> np.ndarray:
    import xxhash

    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return (hashes | np.uint64(1 << 63)).view(np.int64)


class ShortContexts:
    """What contexts of up to two bytes have seen, from the counts of all runs of three.

    There are at most 2^24 such runs, however large the corpus, so every task
    can have them; in prose far fewer occur.
    """

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        order = np.argsort(runs)
        order = order[counts[order] > 0]
        self.runs, self.counts = runs[order], counts[order]
        context, pair = self.runs >> 8, self.runs & 0xFFFF
        pairs = np.bincount(pair, self.counts, 1 << 16)
        self.pairs, singles = pairs, pairs.reshape(256, 256).sum(axis=0)
        # Total count and number of the bytes seen after two, one and no bytes. The
        # shorter ones leave out what the next longer context knows.
        self.two = np.bincount(context, self.counts, 1 << 16), np.bincount(context, minlength=1 << 16)
        after, seen = np.arange(1 << 16) & 0xFF, pairs.reshape(256, 256) > 0
        self.one = (
            pairs.reshape(256, 256).sum(axis=1)[after] - np.bincount(context, pairs[pair], 1 << 16),
            seen.sum(axis=1)[after] - self.two[1],
        )
        self.none = singles.sum() - seen @ singles, (singles > 0).sum() - seen.sum(axis=1)
        self.singles, self.new = singles, max(1, 256 - int((singles > 0).sum()))

    def seen(self, runs: np.ndarray) -> np.ndarray:
        """Counts of runs of three bytes."""
        if not len(self.runs):
            return np.zeros(len(runs))
        place = np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)
        return np.where(self.runs[place] == runs, self.counts[place], 0)


def byte_costs(grams: np.ndarray, counts: np.ndarray, short: ShortContexts) -> np.ndarray:
    """log10 probability of each gram's last byte after the bytes before it.

    `grams` are distinct numbers of ORDER + 1 bytes. Of those that share the
    three bytes before the last, all of the corpus must be there. `counts` says
    how often each was learned, 0 if never.
    """
    cost, found = np.zeros(len(grams)), np.zeros(len(grams), bool)

    def ask(seen, total, kinds) -> None:
        """Charge a context's hits, and the escape of what it has not seen."""
        nonlocal cost, found
        asked = ~found & (total > 0)
        hit = asked & (seen > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            cost = np.where(hit, cost + np.log10((seen - 0.5) / total), cost)
            cost = np.where(asked & ~hit, cost + np.log10(kinds / (2 * total)), cost)
        found |= hit

    longer = None  # the next longer context: its place, its distinct grams, their counts and kinds
    for order in range(ORDER, 1, -1):
        names, place = np.unique(grams & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
        if order > 2:
            here = np.bincount(place, counts)
            context = np.unique(names >> 8, return_inverse=True)[1]
            total, kinds = np.bincount(context, here)[context], np.bincount(context, here > 0)[context]
        else:
            here, context = short.seen(names), names >> 8
            total, kinds = (of[context] for of in short.two)
        seen, total, kinds = here[place], total[place], kinds[place]
        left_total, left_kinds = total, kinds
        if longer is not None:
            # Exclusion: take off what this context counts for bytes the longer one knows.
            context_of, first, longer_count, longer_kinds = longer
            known = np.bincount(context_of[first], seen[first] * (longer_count[first] > 0))
            left_total = total - known[context_of]
            left_kinds = kinds - longer_kinds
        ask(seen, left_total, left_kinds)
        longer = context[place], np.unique(place, return_index=True)[1], seen, kinds
    before, last = grams >> 8 & 0xFFFF, grams & 0xFF
    ask(short.pairs[grams & 0xFFFF], *(of[before] for of in short.one))
    ask(short.singles[last], *(of[before & 0xFF] for of in short.none))
    return np.where(found, cost, cost - np.log10(short.new))


def _stored(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, read from Parquet files in the shared work folder."""
    folder = run_folder(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _unpacked(rows: bytes) -> tuple[list, list, list]:
    """Ids, held-out flags and texts of a packed run of rows."""
    import zstandard

    return pickle.loads(zstandard.decompress(rows))


def _in_blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Stores the texts in compressed runs of rows, each with the number of its
    block of about BLOCK bytes."""

    def start():
        import zstandard

        state = {"block": TaskContext.get().partitionId() << 32, "size": 0}

        def pack(ids: list, held: list, texts: list) -> dict[str, list]:
            runs: dict[int, tuple[list, list, list]] = {}
            for row in zip(ids, held, texts, strict=True):
                if state["size"] > BLOCK:
                    state.update(block=state["block"] + 1, size=0)
                state["size"] += len(row[2] or "")
                for column, value in zip(runs.setdefault(state["block"], ([], [], [])), row, strict=True):
                    column.append(value)
            return {"block": list(runs), "rows": [zstandard.compress(pickle.dumps(run)) for run in runs.values()]}

        return pack

    packed = map_chunks(docs.select("doc_id", held_out.alias("held_out"), "text"), start, "block long, rows binary")
    return _stored(packed, "text-blocks")


def _listed(blocks: DataFrame) -> DataFrame:
    """Distinct words and grams of each block: block, key, learned."""

    def run(batches):
        def flush(block: int, seen: dict[bytes, int], spelled: _GramCounts) -> pd.DataFrame:
            grams, counts = spelled.total()
            learned = np.fromiter(seen.values(), np.int64, len(seen))
            return pd.DataFrame({
                "block": block,
                "key": np.concatenate([_hashes(list(seen)), grams]),
                "learned": np.concatenate([learned, counts]),
            })

        block, learned, others, spelled = None, Counter(), set(), _GramCounts()
        for batch in batches:
            for number, rows in zip(batch["block"], batch["rows"], strict=True):
                if number != block and block is not None:
                    yield flush(block, dict.fromkeys(others, 0) | learned, spelled)
                    learned, others, spelled = Counter(), set(), _GramCounts()
                block = number
                for _, held, text in zip(*_unpacked(rows), strict=True):
                    words = _words(text)
                    (others if held else learned).update(words)
                    spelled.add(b" ".join(words), not held)
        if block is not None:
            yield flush(block, dict.fromkeys(others, 0) | learned, spelled)

    return blocks.mapInPandas(run, "block long, key long, learned long")


def _packed_answers(answers: DataFrame) -> DataFrame:
    """Values in runs of up to ANSWERS, packed for each block: (block, packed).

    Keys are in order and stored as steps, bytes of one weight side by side,
    which compresses to half of what the rows take.
    """

    def pack(blocks: np.ndarray, keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
        import zstandard

        order = np.lexsort((keys, blocks))
        numbers, starts = np.unique(blocks[order], return_index=True)
        runs = []
        for part in np.split(order, starts[1:]):
            key, value = keys[part], values[part]
            words = int(np.searchsorted(key, 0))  # counts of words need double precision
            columns = np.diff(key, prepend=0), value[:words], value[words:].astype(np.float32)
            planes = [c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns]
            runs.append(zstandard.compress(pickle.dumps((len(key), words, b"".join(planes)))))
        return pd.DataFrame({"block": numbers, "packed": runs})

    def run(batches):
        waiting, size = [], 0
        for batch in batches:
            waiting.append([batch[name].to_numpy() for name in ("block", "key", "value")])
            size += len(batch)
            if size >= ANSWERS:
                yield pack(*map(np.concatenate, zip(*waiting, strict=True)))
                waiting, size = [], 0
        if size:
            yield pack(*map(np.concatenate, zip(*waiting, strict=True)))

    return answers.mapInPandas(run, "block long, packed binary")


def _unpacked_answers(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of a packed run."""
    import zstandard

    n, words, raw = pickle.loads(zstandard.decompress(packed))

    def column(start: int, count: int, kind: type) -> np.ndarray:
        size = np.dtype(kind).itemsize
        planes = np.frombuffer(raw, np.uint8, count * size, start).reshape(size, count)
        return np.ascontiguousarray(planes.T).view(kind).ravel()

    counts = column(8 * n, words, np.float64)
    return np.cumsum(column(0, n, np.int64)), np.append(counts, column(8 * (n + words), n - words, np.float32))


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """log10 probability of every text, learned from those not `held_out`.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    that were learned), train_tokens (all learned tokens), base_score (each
    token by its own frequency, half a count added) and score (this model).

    One row per input row, repeated rows included. Null and empty texts are
    the end token alone; a null `held_out` counts as false; null ids stay
    null; other columns are ignored. With nothing to learn from, all bytes are
    equally likely.
    """
    blocks = _in_blocks(docs, F.coalesce(held_out, F.lit(False)))
    listed = _stored(_listed(blocks), "block-contents")
    learned = _stored(listed.groupBy("key").agg(F.sum("learned").alias("learned")), "learned-counts")
    tokens = learned.where(IS_WORD).where("learned > 0").agg(
        F.coalesce(F.sum("learned"), F.lit(0)), F.count("*")
    ).first()
    grams = learned.where("key >= 0")
    by_run = grams.groupBy(F.col("key").bitwiseAND(F.lit(0xFFFFFF)).alias("run"))
    runs = by_run.agg(F.sum("learned").alias("learned"), F.count("*").alias("grams")).toArrow()  # 2^24 rows at most
    run, count, together = (runs[name].to_numpy() for name in ("run", "learned", "grams"))
    short, n_groups = ShortContexts(run, count), max(1, -(-int(together.sum()) // GROUP))

    def costs(group: pd.DataFrame) -> pd.DataFrame:
        value = byte_costs(group["key"].to_numpy(), group["learned"].to_numpy(), short)
        # Single precision packs better; doubles also hold the counts of words.
        return pd.DataFrame({"key": group["key"], "value": value.astype(np.float32).astype(float)})

    before_last = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFFFF))
    values = grams.groupBy(F.pmod(F.xxhash64(before_last), F.lit(n_groups)).alias("group")).applyInPandas(
        costs, "key long, value double"
    ).union(learned.where(IS_WORD).where("learned > 0").select("key", F.col("learned").cast("double")))
    answers = _packed_answers(listed.join(values, "key").select("block", "key", "value"))

    total, kinds = tokens

    def score(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        runs = [_unpacked_answers(packed) for packed in known["packed"]]
        found, values = map(np.concatenate, zip(*runs, strict=True)) if runs else (np.zeros(0, np.int64), np.zeros(0))
        del known, runs
        keys = pd.Index(found)
        if not keys.is_unique:  # two tasks may have listed parts of the block
            found, first = np.unique(found, return_index=True)
            keys, values = pd.Index(found), values[first]
        # The last value answers for keys not found: words that were not learned.
        values = np.append(values, 0)

        def scored(texts: list[list[bytes]]) -> None:
            """Adds the rows of texts, given as their words."""
            numbers, sizes = _grams([b" ".join(words) for words in texts])
            costs = np.add.reduceat(values[keys.get_indexer(numbers)], np.cumsum(sizes) - sizes)
            words = list(set().union(*texts))
            count = values[keys.get_indexer(_hashes(words))]
            base = np.log10((count + 0.5) / (total + 0.5 * (kinds + 1)))
            of = dict(zip(words, zip((count > 0).tolist(), base.tolist(), strict=True), strict=True))
            for tokens, cost in zip(texts, costs.tolist(), strict=True):
                known_words, base_costs = zip(*map(of.__getitem__, tokens), strict=True)
                rows.append((len(tokens), sum(known_words), total, math.fsum(base_costs), cost))

        ids, flags, rows, waiting, size = [], [], [], [], 0
        for run in block["rows"]:
            run_ids, run_flags, texts = _unpacked(run)
            ids += run_ids
            flags += run_flags
            for text in texts:
                waiting.append(_words(text))
                size += len(text or "")
                if size > SLICE:
                    scored(waiting)
                    waiting, size = [], 0
        if waiting:
            scored(waiting)
        result = pd.DataFrame(rows, columns=["n_tokens", "n_known", "train_tokens", "base_score", "score"])
        return result.assign(doc_id=pd.array(ids, "Int64"), held_out=flags)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
