"""Exact token ids and token counts of public tokenizers over a corpus.

For counting, a text is cut into pre-tokens at places no token can cross (a
space that follows a visible character). Corpora repeat their pre-tokens, so
the pieces of each distinct pre-token of the corpus are counted once, and the
counts are joined to the pre-tokens of the documents. Documents go in blocks
that list a pre-token once, which keeps that join small.
"""

from __future__ import annotations

import json
import math
import pickle
import re
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspan.llm.texts import ROWS_AT_ONCE, utf8
from vitalspan.session import run_folder

#: Characters of text in a block, about.
BLOCK = 16 << 20
#: Groups of pre-tokens, by hash, that are counted apart; their number grows with
#: the root of the corpus, faster than new words come up, from CORPUS characters on.
GROUPS = 512
CORPUS = 32 << 30

# Split pattern of byte-level BPE with `use_regex`.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class TokenizerFile:
    """A tokenizer file, read once and sent to the tasks with their code.

    `.json` files follow the `tokenizers` library, `.model` files follow
    `sentencepiece`, both with default handling of special strings in texts
    and without added begin, end or padding tokens.
    """

    def __init__(self, path: str):
        self.is_model = path.endswith(".model")
        self.content = Path(path).read_bytes()

    def encoder(self):
        """A function from one text to its list of ids."""
        if self.is_model:
            import sentencepiece

            return sentencepiece.SentencePieceProcessor(model_proto=self.content).encode
        fast = _byte_level_encoder(json.loads(self.content))
        if fast:
            return fast
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.content.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids

    def pre_tokens(self, text: str) -> tuple[str, list[str]]:
        """The first part of a (not empty) text and the others; their ids follow one another.

        A text is cut at each space that follows a visible character; that
        space is left out of the part it starts.
        """
        if self.is_model and "\u2581" in text:  # the library's own sign for a space
            return text, []
        if text[0] != " " and not re.search(r"\s ", text):
            first, *rest = text.split(" ")
        else:
            first, *rest = re.split(r"(?<=\S) ", text)
        return first, rest

    def part_encoders(self):
        """Functions from the first, and from a later, part of `pre_tokens` to ids."""
        encode = self.encoder()
        if not self.is_model:
            return encode, lambda part: encode(" " + part)
        # This library puts a space before every text by itself.
        space = encode("a ")[len(encode("a")):]
        return encode, lambda part: encode(part) if part else space


def _byte_level_encoder(spec: dict):
    """A faster engine for plain byte-level BPE files, with equal ids; None for others."""
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (
        model.get("type") == "BPE"
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not spec.get("normalizer")
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    )
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    if not plain or any(t.get(k) for t in spec.get("added_tokens", []) for k in ("single_word", "lstrip", "rstrip")):
        return None
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):  # ids must also rank the merges
        return None
    import tiktoken

    # Byte-level files write printable bytes as themselves, others from U+0100 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    byte_of = {chr(b): b for b in shown} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))
    }
    ranks = {bytes(byte_of[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
    engine = tiktoken.Encoding("file", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens=special)
    marks = tuple(special)

    def encode(text: str) -> list[int]:
        if any(mark in text for mark in marks):
            return engine.encode(text, allowed_special="all")
        return engine.encode_ordinary(text)

    return encode


class _Places(dict):
    """Places of a block's distinct pre-tokens: number of groups * place in the group + group."""

    def __init__(self, n_groups: int) -> None:
        super().__init__()
        self.groups: list[list[str]] = [[] for _ in range(n_groups)]

    def __missing__(self, part: str) -> int:
        group = zlib.crc32(part.encode()) % len(self.groups)
        place = self[part] = len(self.groups) * len(self.groups[group]) + group
        self.groups[group].append(part)
        return place


def _packed(value) -> bytes:
    import zstandard

    return zstandard.compress(pickle.dumps(value))


def _unpacked(value: bytes):
    import zstandard

    return pickle.loads(zstandard.decompress(value))


def _in_blocks(docs: DataFrame, file: TokenizerFile, n_groups: int) -> DataFrame:
    """Documents as places of their pre-tokens, and the pre-tokens: block, group, content.

    Rows without a group hold ids, bytes, pre-tokens per document and places;
    the others hold the distinct pre-tokens of a block and group, in order. A
    pre-token starts with "^" at the start of a text and with its space elsewhere.
    """

    def run(batches):
        def rows(groups: list, contents: list) -> pa.RecordBatch:
            columns = [pa.array([block] * len(groups), pa.int64()), pa.array(groups, pa.int32()), pa.array(contents, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["block", "group", "content"])

        def lists() -> pa.RecordBatch:
            filled = [group for group in range(n_groups) if places.groups[group]]
            return rows(filled, [_packed(places.groups[group]) for group in filled])

        block, places, size = TaskContext.get().partitionId() << 32, _Places(n_groups), 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids, texts = (column.to_pylist() for column in batch.slice(at, ROWS_AT_ONCE).columns)
                found, ends = [], []
                for text in texts:
                    if text:
                        head, rest = file.pre_tokens(text)
                        found += sorted([places["^" + head], *(places[" " + part] for part in rest)])
                        size += len(text)
                    ends.append(len(found))
                # Sorted places pack best as steps, all low bytes first.
                spread = np.diff(np.array(found, np.int32), prepend=np.int32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()
                yield rows([None], [_packed((ids, [len(utf8(t)) for t in texts], ends, spread))])
                if size > BLOCK:
                    yield lists()
                    block, places, size = block + 1, _Places(n_groups), 0
        yield lists()

    return docs.select("doc_id", "text").mapInArrow(run, "block long, group int, content binary")


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Token count of every text: doc_id, n_bytes, n_tokens, over_limit.

    Pieces are counted once per distinct pre-token and joined to the
    pre-tokens of each document; token ids are never kept. One row per input
    row, repeated rows included; a null or empty text has 0 tokens; a null id
    stays null; other columns are ignored.
    """
    file = TokenizerFile(tokenizer)
    size = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_groups = int(GROUPS * math.sqrt(1 + size / CORPUS))
    packed, folder = _in_blocks(docs, file, n_groups), run_folder(docs.sparkSession, "token-blocks")
    packed.write.option("compression", "none").parquet(folder)
    blocks = docs.sparkSession.read.schema(packed.schema).parquet(folder)
    encoders = []  # made once per task

    def count_pieces(runs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The lists of one group pass by; only its distinct pre-tokens are kept."""
        if not encoders:
            encoders.extend(file.part_encoders())
        first, rest = encoders
        pieces: dict[str, int] = {}
        for lists in runs:
            answers = []
            for content in lists["content"]:
                parts = _unpacked(content)
                for part in parts:
                    if part not in pieces:
                        pieces[part] = len((first if part[0] == "^" else rest)(part[1:]))
                answers.append(_packed(np.array([pieces[part] for part in parts], np.int64)))
            yield pd.DataFrame({"of": lists["block"], "group": lists["group"], "pieces": answers})

    def count(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        answers = {group: _unpacked(pieces) for group, pieces in zip(known["group"], known["pieces"], strict=True)}
        pieces = np.zeros((max(map(len, answers.values()), default=0), n_groups), np.int64)
        for group, counts in answers.items():
            pieces[: len(counts), group] = counts
        pieces, counted = pieces.ravel(), []
        for content in block["content"]:
            ids, n_bytes, ends, spread = _unpacked(content)
            places = np.cumsum(np.frombuffer(spread, np.uint8).reshape(4, -1).T.copy().view(np.int32))
            sums = np.append(0, np.cumsum(pieces[places]))[ends]
            counted.append(pd.DataFrame({
                "doc_id": pd.array(ids, "Int64"), "n_bytes": n_bytes, "n_tokens": np.diff(sums, prepend=0),
            }))
        return pd.concat(counted)

    answers = blocks.where("group is not null").groupBy("group").applyInPandas(
        count_pieces, "of long, group int, pieces binary"
    )
    counted = blocks.where("group is null").groupBy("block").cogroup(answers.groupBy("of")).applyInPandas(
        count, "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
