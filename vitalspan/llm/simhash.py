"""SimHash near-duplicates: fingerprints, close pairs by shared blocks, groups.

Fingerprints that differ in few bits agree on most blocks of their bits
(pigeonhole principle). Distinct fingerprints meet where they share enough
blocks; their Hamming distance is then verified, and links become groups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspan.llm.components import connected_components
from vitalspan.llm.texts import map_chunks, utf8

BITS = 64
#: Unrelated fingerprints that may share a key on average. The more fingerprints
#: there are, the more bits a key has to have.
MET_BY_CHANCE = 64
#: Fingerprints compared with each other in one place. Where more share a key,
#: as in a large group of near copies, FINE_BLOCKS keep any group bounded.
MAX_TOGETHER = 512
FINE_BLOCKS = 16


def _fingerprinter(shingle: int):
    import xxhash

    def fingerprint(text: str | None) -> int:
        words = utf8(text).lower().split()  # bytes: A-Z and ASCII white space only
        if not words:
            return 0
        runs = zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), np.uint64)
        ones = np.zeros(BITS, np.int64)
        for at in range(0, len(hashes), 65536):
            part = hashes[at : at + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
        return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])

    return fingerprint


def simhash(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint bigint) per row, from word shingles with repeats.

    Texts with fewer words than a shingle are one shingle; texts without a
    word, null ones included, have fingerprint 0.
    """

    def start():
        fingerprint = _fingerprinter(shingle)
        return lambda ids, texts: {"doc_id": ids, "fingerprint": [fingerprint(t) for t in texts]}

    return map_chunks(docs.select("doc_id", "text"), start, "doc_id long, fingerprint long")


def _block_masks(blocks: int, shared: int) -> list[int]:
    """Bit masks, as signed 64-bit numbers, of every choice of `shared` blocks."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    masks = [sum(choice) for choice in combinations(parts, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _shared_blocks(fingerprints: int, max_bits: int) -> int:
    """How many blocks close pairs are to share, for keys with enough bits.

    At least two, which leaves about 25 of 64 bits if three may differ; four
    leave 36, and so on, with more keys for each fingerprint.
    """
    shared = 2
    while BITS * shared // (max_bits + shared) < BITS // 2 + 16 and fingerprints > MET_BY_CHANCE << (
        BITS * shared // (max_bits + shared)
    ):
        shared += 1
    return shared


def _keyed(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Each fingerprint under every key: which blocks, and their bits."""
    keys = F.array(*(F.struct(F.lit(i).alias("k"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)))
    return fingerprints.select("fp", F.explode(keys).alias("key")).select("fp", "key.k", "key.bits")


def _links_within(groups: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect the close fingerprints of each (bounded) group.

    Pairs are compared inside the task; a group of n gives fewer than n links,
    from each fingerprint to the least one it reaches within the group.
    """

    def components(values: np.ndarray) -> np.ndarray:
        close = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits
        root = np.arange(len(values), dtype=np.int32)
        while True:
            least = np.where(close, root[None, :], np.int32(len(values))).min(axis=1)
            if (least == root).all():
                return root
            root = least[least]

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
                for members in batch.column(0).slice(at, 256):
                    values = np.sort(members.values.to_numpy())
                    root = components(values.view(np.uint64))
                    other = root != np.arange(len(root))
                    a.append(values[other])
                    b.append(values[root[other]])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], schema=schema)

    return groups.select("members").mapInArrow(run, "a long, b long")


def close_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct `fp` at most `max_bits` apart.

    Not every close pair is listed, but each is connected by links.
    """
    shared = _shared_blocks(fingerprints.count(), max_bits)
    keyed = _keyed(fingerprints, _block_masks(max_bits + shared, shared))
    sizes = keyed.groupBy("k", "bits").agg(F.count("*").alias("n")).where("n > 1")
    met = keyed.join(sizes, ["k", "bits"]).select("fp", "k", "bits", "n").checkpoint()
    members = F.collect_list("fp").alias("members")
    few = met.where(F.col("n") <= MAX_TOGETHER).groupBy("k", "bits").agg(members)
    # All but max_bits fine blocks agree, so a group has 2 ** 12 members at most.
    crowded = met.where(F.col("n") > MAX_TOGETHER).select("fp").distinct()
    many = _keyed(crowded, _block_masks(FINE_BLOCKS, FINE_BLOCKS - max_bits)).groupBy("k", "bits").agg(members)
    return _links_within(few, max_bits).union(_links_within(many.where(F.size("members") > 1), max_bits)).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and group of every text: doc_id, fingerprint, component_id.

    `fingerprint` has 16 lower-case hex digits. `component_id` is the least
    doc_id that can be reached over fingerprints at most `max_bits` apart, the
    document itself included. One row per input row, repeated rows included.
    Texts without words share fingerprint 0 and are linked like any other; a
    row with a null id gets the group of its fingerprint, null if no row of
    the group has an id. Other columns are ignored.
    """
    marked = simhash(docs, shingle).checkpoint()
    distinct = marked.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("least_id")).checkpoint()
    roots = connected_components(close_links(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "least_id", F.coalesce("root", "fp").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    component = rooted.join(groups, "root").select("fp", "component_id")
    return marked.join(component, marked.fingerprint == component.fp).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
