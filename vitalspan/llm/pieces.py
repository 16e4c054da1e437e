"""SentencePiece encoding by a streaming Viterbi search, and decoding.

Every prefix of a text has one best path: its encoding. The last piece of that
path is the one piece that the merges would leave standing next to the path
before it, so paths grow by one piece with a pointer back. The search keeps a
window bounded by the longest piece: as soon as all paths that can still grow
go through one boundary, the ids before it are final. The ids equal those of
the library for models of the byte-pair kind.

No piece reaches from a visible character into a following space, so words are
final one by one, and a task searches each distinct word once.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from os.path import commonprefix
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame

from vitalspan.llm.texts import map_chunks

#: The sign that stands for a space in pieces.
SPACE = "▁"
#: Distinct words, and pairs of pieces, a task remembers before it starts afresh
#: (about 150 MB each).
REMEMBERED = 600_000


_NONE: dict[str, bool] = {}
_NEVER = float("-inf")


class PieceVocabulary:
    """Pieces, scores and byte pieces of a SentencePiece `.model` file."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=Path(path).read_bytes())
        ids = range(model.get_piece_size())
        self.text = [model.id_to_piece(i) for i in ids]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        apart = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        self.ids = {self.text[i]: i for i in ids if i not in apart}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        bytes_of = {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.raw = [bytes_of.get(i) or self.text[i].replace(SPACE, " ").encode() for i in ids]
        self.words_apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.longest = max(map(len, self.ids), default=1)
        #: Lengths of the pieces that end in two given characters, longest first.
        lengths: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 1:
                lengths.setdefault(piece[-2:], set()).add(len(piece))
        self.lengths = {end: tuple(sorted(found, reverse=True)) for end, found in lengths.items()}
        #: For a piece: which pieces the merges leave standing next to it.
        self.beside: dict[str, dict[str, bool]] = {}
        self.known_pairs = 0

    def merged(self, text: str) -> list[str]:
        """Merge neighbours of a short text, best-scored piece first, until none is left."""
        score, parts = self.scores.get, list(text)
        gains = [score(a + b, _NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        while gains:
            best = max(gains)
            if best == _NEVER:
                break
            at = gains.index(best)
            parts[at] += parts.pop(at + 1)
            del gains[at]
            if at:
                gains[at - 1] = score(parts[at - 1] + parts[at], _NEVER)
            if at < len(gains):
                gains[at] = score(parts[at] + parts[at + 1], _NEVER)
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces are what merging their text gives."""
        if self.known_pairs > REMEMBERED:
            self.beside.clear()
            self.known_pairs = 0
        self.known_pairs += 1
        apart = self.merged(left + right) == ([left, right] if left else [right])
        self.beside.setdefault(left, {})[right] = apart
        return apart

    def last_piece(self, text: str, end: int, last: dict[int, str]) -> str:
        """The last piece of the best path to `end`, given those to all boundaries before."""
        for size in self.lengths.get(text[max(0, end - 2) : end], ()):
            piece = text[end - size : end] if size <= end else ""
            if piece in self.ids and end - size in last:
                left = last[end - size]
                apart = self.beside.get(left, _NONE).get(piece)
                if apart or (apart is None and self.stay_apart(left, piece)):
                    return piece
        return text[end - 1]

    def segments(self, text: str) -> Iterator[str]:
        """Pieces of a text, each given out as soon as it is final."""
        longest = self.longest
        last = {0: ""}  # boundary -> the piece that ends there on the best path
        done = 0
        for end in range(1, len(text) + 1):
            last[end] = self.last_piece(text, end, last)
            if end == len(text) or end - done >= 4 * longest:
                # Only the last boundaries can grow; go back to where they meet.
                alive = {end} if end == len(text) else set(range(end - longest + 1, end + 1))
                while len(alive) > 1:
                    latest = max(alive)
                    alive = (alive - {latest}) | {latest - len(last[latest])}
                common = at = alive.pop()
                final = []
                while at > done:
                    final.append(last[at])
                    at -= len(last[at])
                yield from reversed(final)
                # The piece before the common boundary still decides what may follow it.
                done = common
                last = {boundary: piece for boundary, piece in last.items() if boundary >= done}

    def words(self, text: str) -> list[str]:
        """Parts of a text that no piece spans, each without the space it starts with."""
        if not self.words_apart:
            return [text]
        if text[0] != " " and "  " not in text:
            return text.split(" ")
        return re.split(r"(?<=[^ ]) ", text)

    def _ids(self, segments: Iterable[str]) -> list[int]:
        ids: list[int] = []
        for piece in segments:
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]
        return ids

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Parts of `words` with their ids.

        In sorted order a word mostly starts like the one before it, whose
        paths up to there are used again. Long ones are searched by window.
        """
        before, last = "", {0: ""}
        for word in sorted(words):
            text = SPACE + word.replace(" ", SPACE)
            if len(text) > 4 * self.longest:
                yield word, self._ids(self.segments(text))
                continue
            shared = len(commonprefix((before, text)))
            # Boundaries beyond `shared` are overwritten before they are read.
            for end in range(shared + 1, len(text) + 1):
                last[end] = self.last_piece(text, end, last)
            path, at = [], len(text)
            while at:
                path.append(last[at])
                at -= len(last[at])
            yield word, self._ids(reversed(path))
            before = text

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that is put before every text."""
        return b"".join(map(self.raw.__getitem__, ids)).decode(errors="replace")[1:]


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Ids of every text and whether they decode to it: doc_id, n_tokens, ids, round_trip.

    A space is put before a text that is not empty, as the library does by
    default. Characters without a piece become their UTF-8 bytes. Null and
    empty texts have no ids. `round_trip` is false only for texts that hold
    the space sign itself, which decodes to a space. One row per input row,
    repeated rows included; null ids stay null; other columns are ignored.
    """
    vocabulary = PieceVocabulary(model)

    def start():
        ids_of: dict[str, bytes] = {}

        def encode(ids: list, texts: list) -> dict[str, list]:
            if len(ids_of) > REMEMBERED:
                ids_of.clear()
            parts = [vocabulary.words(t) if t else [] for t in texts]
            for word, found in vocabulary.encode_words(set().union(*parts) - ids_of.keys()):
                ids_of[word] = array("i", found).tobytes()
            found = [np.frombuffer(b"".join(map(ids_of.__getitem__, words)), np.int32) for words in parts]
            return {
                "doc_id": ids,
                "n_tokens": [len(x) for x in found],
                "ids": found,
                "round_trip": [vocabulary.decode(x.tolist()) == (t or "") for x, t in zip(found, texts, strict=True)],
            }

        return encode

    return map_chunks(docs.select("doc_id", "text"), start, "doc_id long, n_tokens long, ids array<int>, round_trip boolean")
