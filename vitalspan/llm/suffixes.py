"""Exact removal of repeated passages with suffix arrays.

Every run of `length` bytes (a window) is filed under a key that depends on
its content alone: the least hash of the grams inside it. Neighbouring windows
mostly share their key and travel as one segment. Equal windows have equal
keys, so the text under keys that occur twice is all a suffix array has to
see. A task sorts the suffixes of some whole keys in two stages: suffixes
smaller than their successors are sorted directly, the others follow from them
by scanning the buckets of first bytes. Common prefixes of neighbours in that
order then show which windows repeat.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from vitalspan.llm.texts import map_chunks, utf8
from vitalspan.session import run_folder

#: Share of a window that a gram covers; longer grams make fewer chance meetings.
GRAM_SHARE = 3
#: Bytes whose windows are keyed at once.
BLOCK = 1 << 20
#: Bytes of text that one suffix array holds. The text of a larger key is dealt
#: to several; one window of each kind they find then meets those of the others.
SORTED_TOGETHER = 1 << 19
#: Windows of such dealt texts that one task compares, at 48 bytes each.
WINDOWS_TOGETHER = 1 << 22
#: Never a byte of UTF-8 text, so no window that holds it equals a real one.
GAP = 0xFF

_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


class _RangeHashes:
    """64-bit polynomial hashes of any byte ranges of a text."""

    def __init__(self, multiplier: int):
        self.multiplier, self.inverse = multiplier, pow(multiplier, -1, 1 << 64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def of(self, raw: np.ndarray):
        """A function from start and end positions to hashes."""
        if len(self.powers) <= len(raw):
            steps = np.ones(len(raw) + 1, np.uint64)
            steps[1:] = self.multiplier
            self.powers = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = self.inverse
            self.inverses = np.cumprod(steps, dtype=np.uint64)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * self.powers[: len(raw)], out=sums[1:])

        def hashes(start, end) -> np.ndarray:
            found = (sums[end] - sums[start]) * self.inverses[start]
            found ^= found >> np.uint64(32)
            found *= np.uint64(0xBF58476D1CE4E5B9)
            return found ^ (found >> np.uint64(29))

        return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every `width` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


SEGMENTS = "doc_id long, digest long, start long, windows int, bucket long, content long, twice int"


def _segmenter(length: int):
    """Segments of texts: runs of window starts with one key, and their content hash.

    `twice` is 1 where the least gram occurs again in the segment, so that
    its windows may be equal to each other, as in a text of one line repeated.
    """
    gram = length // GRAM_SHARE
    grams = length - gram + 1  # in a window
    ranges = _RangeHashes(_MULTIPLIERS[0])

    def segments(ids: list, digests: list, texts: list) -> dict[str, list]:
        out: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(5)]
        rows: list[np.ndarray] = [np.empty(0, np.int64)]
        for row, text in enumerate(texts):
            whole = np.frombuffer(utf8(text), np.uint8)
            for at in range(0, len(whole) - length + 1, BLOCK):
                raw = whole[at : at + BLOCK + length - 1]
                hashes = ranges.of(raw)
                places = np.arange(len(raw) - gram + 1)
                values = hashes(places, places + gram)
                keys = _sliding_minimum(values, grams)
                starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                ends = np.append(starts[1:], len(keys))
                rows.append(np.full(len(starts), row))
                content = hashes(starts, ends + length - 1)
                twice = np.zeros(len(starts), np.int64)
                # Grams that are the least of some window, and those followed by an equal one.
                most = np.full(grams - 1, ~np.uint64(0))
                least = np.flatnonzero(~values == _sliding_minimum(np.concatenate([most, ~keys, most]), grams))
                later = least[1:][values[least[1:]] == values[least[:-1]]]
                window = np.maximum(later - grams + 1, 0)
                window = window[keys[window] == values[later]]
                twice[np.searchsorted(starts, window, "right") - 1] = 1
                found = (starts + at, ends - starts, keys[starts].view(np.int64), content.view(np.int64), twice)
                for column, values in zip(out, found, strict=True):
                    column.append(values)
        row = np.concatenate(rows)
        take = [[column[i] for i in row] for column in (ids, digests)]
        return dict(zip((c.split()[0] for c in SEGMENTS.split(", ")), [*take, *map(np.concatenate, out)], strict=True))

    return segments


def suffix_order(text: bytes, depth: int) -> np.ndarray:
    """Suffixes of a text in order of their first `depth` bytes, or deeper.

    Two stages: only suffixes smaller than their successors are compared;
    each other one takes its place when the suffix after it is passed in a
    scan over the buckets of equal first bytes.
    """
    size = len(text)
    if not size:
        return np.empty(0, np.int64)
    raw = np.frombuffer(text, np.uint8).astype(np.int16)
    following = np.append(raw[1:], -1)
    # In a run of one byte, what ends the run decides.
    turn = np.where(raw != following, np.arange(size), size)
    turn = np.minimum.accumulate(turn[::-1])[::-1]
    smaller = raw[turn] < following[turn]
    direct = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: text[i : i + depth]), np.int64)
    bounds = np.searchsorted(raw[direct], np.arange(257))
    induced: dict[int, list[np.ndarray]] = defaultdict(list)
    induced[int(raw[-1])].append(np.array([size - 1]))
    order = []
    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else np.empty(0, np.int64)
        larger = [wave]
        while len(wave):  # the same byte before: next in this bucket
            before = wave[wave > 0] - 1
            wave = before[raw[before] == byte]
            larger.append(wave)
        bucket = np.concatenate([*larger, direct[bounds[byte] : bounds[byte + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[raw[before] > byte]
        if len(before):
            first = raw[before]
            ranked = np.argsort(first, kind="stable")
            kinds, at = np.unique(first[ranked], return_index=True)
            for kind, part in zip(kinds, np.split(before[ranked], at[1:]), strict=True):
                induced[int(kind)].append(part)
    return np.concatenate(order)


def repeated_starts(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks positions whose next `length` bytes also start elsewhere, and the first of each kind."""
    order = suffix_order(text, length)
    ordered = order[order <= len(text) - length].tolist()
    repeated, first = np.zeros(len(text), bool), np.zeros(len(text), bool)
    before, prefix = -1, None
    for at in ordered:
        window = text[at : at + length]
        if window == prefix:
            repeated[at] = repeated[before] = True
        else:
            first[at] = True
        before, prefix = at, window
    return repeated, first


def _runs(marks: np.ndarray) -> list[tuple[int, int]]:
    """Runs of true values as (start, end)."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
    return [*zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)]


RANGES = "bucket long, content long, low int, high int"


def _sorted_ranges(length: int, parts: int):
    """Repeated windows of segments, which come in order of `bucket` and `deal`.

    Where a key was dealt to several suffix arrays, one window of each kind is
    also given out by hash, packed into a row for each of `parts`.
    """
    schema = to_arrow_schema(T.StructType.fromDDL(f"{RANGES}, part int, windows binary"))
    hashers = [_RangeHashes(m) for m in _MULTIPLIERS]

    def settle(rows: dict[tuple[int, int], tuple[bytes, bool]]) -> pa.RecordBatch:
        repeated, first = repeated_starts(bytes([GAP]).join(text for text, _ in rows.values()), length)
        out: list[tuple] = []
        packed = [np.empty((6, 0), np.int64)]
        at = 0
        for (bucket, content), (text, dealt) in rows.items():
            here = slice(at, at + len(text) - length + 1)
            out += [(bucket, content, low, high, None, None) for low, high in _runs(repeated[here])]
            if dealt:
                low = np.flatnonzero(first[here])
                raw = np.frombuffer(text, np.uint8)
                hashes = [h.of(raw)(low, low + length).view(np.int64) for h in hashers]
                same = [np.full(len(low), value) for value in (bucket, content)]
                packed.append(np.stack([*hashes, *same, low, repeated[here][low]]))
            at += len(text) + 1
        windows = np.concatenate(packed, axis=1)
        part = windows[0] % parts
        out += [(None, None, None, None, int(k), windows[:, part == k].tobytes()) for k in np.unique(part)]
        columns = zip(*out, strict=True) if out else [()] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def run(batches):
        rows: dict[tuple[int, int], tuple[bytes, bool]] = {}
        size, last = 0, None
        for batch in batches:
            for bucket, deal, content, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (bucket, deal) != last and size >= SORTED_TOGETHER:
                    yield settle(rows)
                    rows, size = {}, 0
                if (bucket, content) not in rows:
                    rows[bucket, content] = text, deal is not None
                    size += len(text)
                last = bucket, deal
        if rows:
            yield settle(rows)

    return run


def _met_ranges(packed: pd.DataFrame) -> pd.DataFrame:
    """Windows of one part that several suffix arrays hold and none has found repeated."""
    windows = np.concatenate([np.frombuffer(w, np.int64).reshape(6, -1) for w in packed["windows"]], axis=1)
    windows = windows[:, np.lexsort(windows[:2])]
    same = (windows[:2, 1:] == windows[:2, :-1]).all(axis=0)
    again = (np.append(same, False) | np.insert(same, 0, False)) & (windows[5] == 0)
    _, _, bucket, content, low, _ = windows[:, again]
    return pd.DataFrame({"bucket": bucket, "content": content, "low": low, "high": low + 1})


def _cut_out(segments: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The bytes of segments: bucket, deal, content, text binary."""
    wanted = segments.groupBy("doc_id", "digest").agg(
        F.collect_list(F.struct("start", "windows", "bucket", "deal", "content")).alias("wanted")
    )

    def start():
        def cut(documents: list, wishes: list) -> dict[str, list]:
            out: dict[str, list] = {"bucket": [], "deal": [], "content": [], "text": []}
            for text, wished in zip(documents, wishes, strict=True):
                raw = utf8(text)
                for wish in wished:
                    for name in ("bucket", "deal", "content"):
                        out[name].append(wish[name])
                    out["text"].append(raw[wish["start"] : wish["start"] + wish["windows"] + length - 1])
            return out

        return cut

    found = _join_texts(texts, wanted, "inner").select("text", "wanted")
    return map_chunks(found, start, "bucket long, deal int, content long, text binary")


def _join_texts(texts: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join on the id, null ids included, and the text's digest."""
    other = other.withColumnsRenamed({"doc_id": "_id", "digest": "_digest"})
    same = texts.doc_id.eqNullSafe(other["_id"]) & (texts.digest == other["_digest"])
    return texts.join(other.hint("shuffle_hash"), same, how)


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Starts of repeated windows: doc_id, digest, low, high, some more than once.

    `texts` has doc_id, text and digest, a hash of the text.
    """
    spark = texts.sparkSession
    folder = run_folder(spark, "repeated-passages")
    map_chunks(texts.select("doc_id", "digest", "text"), lambda: _segmenter(length), SEGMENTS).write.parquet(folder)
    segments = spark.read.schema(SEGMENTS).parquet(folder)
    # Equal segments are one from here on, so copies cost no more than one text.
    kinds = segments.groupBy("bucket", "content").agg(
        F.count("*").alias("n"), F.max("twice").alias("twice"), F.min(F.struct("doc_id", "digest", "start", "windows")).alias("one")
    )
    met = kinds.groupBy("bucket").agg(
        F.sum(F.col("n") + F.col("twice")).alias("met"),
        F.sum(1 + F.col("twice")).alias("kinds"), F.sum(F.col("one.windows") + length - 1).alias("bytes")
    )
    kinds = kinds.join(met.where("met > 1"), "bucket").checkpoint()
    # A key with much text is dealt to several suffix arrays by content.
    arrays = F.ceil(F.col("bytes") / SORTED_TOGETHER)
    deal = F.when(arrays > 1, F.pmod("content", arrays)).cast("int").alias("deal")
    differing = kinds.where("kinds > 1").select("one.*", "bucket", deal, "content")
    dealt = kinds.where("kinds > 1").where(F.col("bytes") > SORTED_TOGETHER).agg(F.sum("one.windows")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-dealt // WINDOWS_TOGETHER))
    by_key = _cut_out(differing, texts, length).repartition("bucket", "deal").sortWithinPartitions("bucket", "deal")
    sorted_ranges = by_key.mapInArrow(_sorted_ranges(length, parts), f"{RANGES}, part int, windows binary").checkpoint()
    met_ranges = sorted_ranges.where("part is not null").groupBy("part").applyInPandas(_met_ranges, RANGES)
    partly = sorted_ranges.where("part is null").select("bucket", "content", "low", "high").union(met_ranges)
    wholly = kinds.where("n > 1").select("bucket", "content", F.lit(0).alias("low"), F.col("one.windows").alias("high"))
    repeated = wholly.union(partly.join(kinds.where("n > 1"), ["bucket", "content"], "left_anti"))
    return segments.join(repeated, ["bucket", "content"]).select(
        "doc_id", "digest", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")
    )


def remove_repeated_passages(docs: DataFrame, length: int = 400, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove every byte covered by a `length`-byte string that starts elsewhere too.

    Matches stay within a text, may overlap, and may lie in one text; all
    copies go, judged on the input. Returns doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs), kept_sha256 of the bytes left, and `text`
    made of them, without characters that a cut has split.

    One row per input row. Repeated rows count as copies of each other; null
    and empty texts have nothing to remove; null ids stay null. Other columns
    are ignored, but for those named in `carry`, which come back in a struct
    `carried`.
    """
    carried = F.struct(*carry) if carry else F.struct(F.lit(0).alias("none"))
    texts = docs.select("doc_id", "text", carried.alias("carried")).withColumn("digest", F.xxhash64("text"))
    ranges = repeated_ranges(texts, length).groupBy("doc_id", "digest").agg(
        F.sort_array(F.collect_set(F.struct("low", "high"))).alias("ranges")
    )

    def start():
        def remove(ids: list, documents: list, found: list, others: list) -> dict[str, list]:
            out: dict[str, list] = {c: [] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "text")}
            for text, repeated in zip(documents, found, strict=True):
                raw = utf8(text)
                parts, spans, end = [], 0, 0
                for low, high in ((r["low"], r["high"] + length - 1) for r in repeated or ()):
                    if low > end or not spans:
                        parts.append(raw[end:low])
                        spans += 1
                    end = max(end, high)
                kept = b"".join([*parts, raw[end:]])
                out["n_bytes"].append(len(raw))
                out["n_removed"].append(len(raw) - len(kept))
                out["n_spans"].append(spans)
                out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
                out["text"].append(text if not spans else kept.decode(errors="ignore"))
            return {"doc_id": ids, "carried": others} | out

        return remove

    marked = _join_texts(texts, ranges, "left").select("doc_id", "text", "ranges", "carried")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"
    done = map_chunks(marked, start, f"{schema}, carried {texts.schema['carried'].dataType.simpleString()}")
    return done if carry else done.drop("carried")
