"""Corpus operators against brute force, libraries and exact round trips.

All texts, chats and URLs here are made up for the tests.
"""

from __future__ import annotations

import functools
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalspan.llm import chat, components, merkle, packing, pieces, ppm, quality, simhash, suffixes, tokens, urls

WORDS = "the of and to in a is that for it was on be at by heron river copper lantern maple winter signal orchard".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket string, fingerprint string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Nulls, empty, blank and very long texts, ties, repeated rows, periods, copies."""
    rng = random.Random(5)
    passage = prose(rng, 110)
    long = prose(rng, 30_000)
    rows = [(i, prose(rng, rng.randint(1, 150))) for i in range(1, 25)]
    rows += [(30, None), (31, ""), (32, " \n\t "), (33, long), (34, long + " end"), (35, "ab" * 700), (36, "é🙂" * 300)]
    rows += [(40, passage), (41, "before " + passage), (42, passage + " after"), (43, passage), (43, passage)]
    rows += [(None, passage + " lost id"), (None, None), (50, "line one here\n\nline  two\tthere\nline one here"), (51, "A\x1cB C D")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    """The odd texts with further columns, some named like the operators' own."""
    rows = [(i, t, "en" if k % 5 else None, "src", len(t or ""), "x", "y") for k, (i, t) in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables_give_no_rows(empty):
    byte_level = tokenizer("byte_bpe_50k.json")
    results = [
        merkle.compare_with_edits(empty), packing.pack_documents(empty, byte_level), tokens.count_tokens(empty, byte_level, 1024),
        ppm.score_texts(empty, F.lit(False)), suffixes.remove_repeated_passages(empty), quality.judge_quality(empty),
        pieces.encode_pieces(empty, tokenizer("piece_bpe_32k.model")), simhash.near_duplicates(empty),
    ]
    assert [r.count() for r in results] == [0] * len(results)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(docs, name):
    if name.endswith(".model"):
        import sentencepiece

        encode = sentencepiece.SentencePieceProcessor(model_file=tokenizer(name)).encode
    else:
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(tokenizer(name))

        def encode(text: str) -> list[int]:
            return library.encode(text, add_special_tokens=False).ids
    got = Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in tokens.count_tokens(docs, tokenizer(name), 1024).collect())
    assert got == Counter((i, len((t or "").encode()), len(encode(t)) if t else 0) for i, t in odd_texts())


def test_each_distinct_pre_token_is_counted_once(spark, tmp_path, monkeypatch):
    log = str(tmp_path / "counted")

    class Logged(tokens.TokenizerFile):
        def part_encoders(self):
            def logged(encode, mark):
                def run(part):
                    with open(log, "a") as out:
                        out.write(f"{mark}{part}\n")
                    return encode(part)

                return run

            first, rest = super().part_encoders()
            return logged(first, "^"), logged(rest, " ")

    monkeypatch.setattr(tokens, "TokenizerFile", Logged)
    texts = [" ".join(WORDS[i % 3 :]) for i in range(40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert len(tokens.count_tokens(frame, tokenizer("byte_bpe_50k.json"), 1024).collect()) == len(texts)
    with open(log) as lines:
        assert sorted(lines.read().splitlines()) == sorted({f"^{w}" for w in WORDS[:3]} | {f" {w}" for w in WORDS[1:]})


def test_bytes_that_are_nearly_sure_still_cost(spark):
    frame = spark.createDataFrame([(1, "a" * 50_000), (2, "a" * 10_000), (3, "a" * 20_000)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in ppm.score_texts(frame, F.col("doc_id") > 1).collect()}
    assert score[3] - score[2] == pytest.approx(10_000 * math.log10((49_995 - 0.5) / 49_996), rel=1e-3)


def test_more_groups_of_pre_tokens_give_equal_counts(docs, monkeypatch):
    want = Counter(tokens.count_tokens(docs, tokenizer("byte_bpe_50k.json"), 1024).collect())
    monkeypatch.setattr(tokens, "GROUPS", 3)
    monkeypatch.setattr(tokens, "CORPUS", 10_000)
    assert Counter(tokens.count_tokens(docs, tokenizer("byte_bpe_50k.json"), 1024).collect()) == want


def test_packing_places_every_piece_once_without_gaps(docs):
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), size=256).collect()
    counts = {(r.doc_id, r.n_tokens) for r in tokens.count_tokens(docs, tokenizer("byte_bpe_50k.json"), 256).collect()}
    assert sum(r.length for r in rows) >= sum(n + 1 for _, n in counts)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256
    assert all(r.length == 256 for r in rows if r.piece > 0)
    assert len(filled) <= 1.1 * sum(filled.values()) / 256 + 1


def test_pieces_equal_cuts_of_the_library_ids(docs):
    from tokenizers import Tokenizer

    library, size = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), 256
    want = Counter()
    for i, text in odd_texts():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % size or size
        cuts = [0, *range(first, len(ids) + 1, size)]
        for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
            want[i, piece, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())] += 1
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), size=size).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want


def test_packing_plan_uses_the_histogram_up():
    rng = np.random.default_rng(3)
    for lengths in (rng.integers(1, 1025, 20_000), rng.integers(1, 30, 5_000), np.full(999, 513), np.array([1024])):
        counts = np.bincount(lengths, minlength=1025)
        plan = packing.plan_sequences(counts.tolist())
        used = Counter()
        for pattern, times in plan:
            assert sum(pattern) <= 1024
            for length in pattern:
                used[length] += times
        assert used == Counter(lengths.tolist())


def test_repeated_passages_match_brute_force(docs, monkeypatch):
    window = 60
    raws = [(i, (t or "").encode()) for i, t in odd_texts()]
    seen = Counter(raw[at : at + window] for _, raw in raws for at in range(len(raw) - window + 1))
    want = Counter()
    for i, raw in raws:
        gone = np.zeros(len(raw) + 1, bool)
        for at in range(len(raw) - window + 1):
            if seen[raw[at : at + window]] > 1:
                gone[at : at + window] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(b for b, g in zip(raw, gone, strict=False) if not g)
        want[i, len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    for together in (1 << 19, 2_000):  # the second deals keys to several suffix arrays
        monkeypatch.setattr(suffixes, "SORTED_TOGETHER", together)
        rows = suffixes.remove_repeated_passages(docs, window).collect()
        assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows) == want


def test_suffix_order_matches_sorting():
    rng = random.Random(2)
    for _ in range(300):
        text = bytes(rng.choices(b"ab\xff", k=rng.randint(0, 50)))
        assert suffixes.suffix_order(text, 100).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_near_duplicates_match_brute_force(docs):
    import xxhash

    def fingerprint(text: str | None) -> int:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    marks = [(i, fingerprint(t)) for i, t in odd_texts()]
    group = list(range(len(marks)))
    for a, b in combinations(range(len(marks)), 2):
        if (marks[a][1] ^ marks[b][1]).bit_count() <= 3 and group[a] != group[b]:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    least = {g: min((i for (i, _), h in zip(marks, group, strict=True) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, f"{mark:016x}", least[g]) for (i, mark), g in zip(marks, group, strict=True))
    got = Counter((r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == want


def test_crowded_keys_keep_all_links(spark, monkeypatch):
    rng = random.Random(4)
    base = rng.getrandbits(63)
    marks = sorted({base ^ sum(1 << b for b in rng.sample(range(24), rng.randint(0, 5))) for _ in range(150)})
    frame = spark.createDataFrame([(m,) for m in marks], "fp long")
    results = []
    for together in (512, 5):
        monkeypatch.setattr(simhash, "MAX_TOGETHER", together)
        roots = components.connected_components(simhash.close_links(frame, 3)).collect()
        results.append({r.node: r.root for r in roots})
    assert results[0] == results[1]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    roots = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in roots} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(6)
    good = [(i, "en", prose(rng, 120).capitalize() + ".") for i in range(60)]
    noisy = [(100 + i, "en", " ".join(w + "&&&" for w in prose(rng, 120).split())) for i in range(5)]
    loud = [(200 + i, "en", prose(rng, 120).upper() + "!!") for i in range(5)]
    odd = [(300, None, None), (301, "xx", "few words"), (302, "en", "\n".join(["one two three four five six seven eight nine"] * 4))]
    frame = spark.createDataFrame(good + noisy + loud + odd, "doc_id long, lang string, text string")
    rows = {r.doc_id: r for r in quality.judge_quality(frame).collect()}
    assert [i for i, r in rows.items() if r.kept] == [i for i in rows if i < 100] and len(rows) == 73
    assert (rows[302].n_words, rows[302].n_dup_lines, rows[302].n_repeat_words, rows[302].base_failed) == (36, 3, 36, True)
    assert (rows[100].n_symbols, rows[100].n_words) == (360, 120)
    assert (rows[300].n_words, rows[300].word_chars, rows[300].base_failed) == (0, 0, True)


def in_language(rng: random.Random, lang: str, n: int) -> str:
    """Made-up prose: common words of a language between words with its letters."""
    own = {"en": "river copper lantern signal", "fr": "été forêt lumière château", "es": "niño corazón montaña señal"}[lang].split()
    common = quality.COMMON_WORDS[lang].split()
    return " ".join(rng.choice(common if rng.random() < 0.6 else own) for _ in range(n)).capitalize() + "."


@pytest.mark.parametrize("labelled", [True, False])
def test_quality_of_texts_without_a_language(spark, labelled):
    rng = random.Random(9)
    rows = [(1000 * k + i, lang if labelled else None, in_language(rng, lang, 120)) for k, lang in enumerate(("en", "fr", "es")) for i in range(60 - 20 * k)]
    clean = [(5000 + i, None, in_language(rng, lang, 120)) for i, lang in enumerate(["en"] * 6 + ["fr", "es"])]
    loud = [(6000 + i, None, in_language(rng, lang, 120).upper() + "!!") for i, lang in enumerate(("en", "fr", "es"))]
    frame = spark.createDataFrame(rows + clean + loud, "doc_id long, lang string, text string")
    assert {r.doc_id for r in quality.judge_quality(frame).where("not kept").collect()} == {6000, 6001, 6002}


def test_quality_reference_counts_each_text_once(spark):
    rng = random.Random(10)
    clean = [(i, lang, in_language(rng, lang, 120)) for i, lang in enumerate(["en"] * 30 + ["fr"] * 20)]
    shout = in_language(rng, "fr", 120).upper() + "!!"
    copies = [(100 + i, "fr", shout) for i in range(40)]
    # Languages with one or two texts: the shouting ones are made up as junk.
    rare = [(50, "es", in_language(rng, "es", 120)), (200, "es", in_language(rng, "es", 120).upper()), (201, "xx", shout)]
    frame = spark.createDataFrame(clean + copies + rare, "doc_id long, lang string, text string")
    assert {r.doc_id for r in quality.judge_quality(frame).where("kept").collect()} == set(range(51))


def plain_trie(learned: list[bytes]):
    """The trie of the learned texts, and what a byte costs after a context by it."""
    trie: dict[bytes, Counter] = {}
    for text in learned:
        path = bytes(ppm.ORDER) + text
        for at in range(ppm.ORDER, len(path)):
            for order in range(ppm.ORDER + 1):
                trie.setdefault(path[at - order : at], Counter())[path[at]] += 1

    @functools.cache
    def cost(context: bytes, byte: int) -> float:
        known, total = set(), 0.0
        for order in range(ppm.ORDER, -1, -1):
            left = {b: n for b, n in trie.get(context[len(context) - order :], {}).items() if b not in known}
            if left:
                size = sum(left.values())
                if byte in left:
                    return total + math.log10((left[byte] - 0.5) / size)
                total += math.log10(len(left) / (2 * size))
                known |= set(left)
        return total - math.log10(256 - len(known))

    return trie, cost


def test_byte_costs_match_a_plain_trie():
    rng = random.Random(1)
    learned = [bytes(rng.choices(b"abc ", k=rng.randint(0, 9))) + ppm.END for _ in range(60)]
    trie, cost = plain_trie(learned)
    assert sum(10 ** cost(b"\0\0\0ab", byte) for byte in range(256)) == pytest.approx(1)
    spelled = ppm._GramCounts()
    for text in learned:
        spelled.add(text, True)
    for text in (b"abd\n", b"xyz\n", b"cab bage\n", learned[0]):
        spelled.add(text, False)
    grams, counts = spelled.total()
    assert dict(zip(grams.tolist(), counts.tolist(), strict=True)) == {
        int.from_bytes(path[at - ppm.ORDER : at + 1], "big"): trie.get(path[at - ppm.ORDER : at], {}).get(path[at], 0)
        for text in (*learned, b"abd\n", b"xyz\n", b"cab bage\n")
        for path in [bytes(ppm.ORDER) + text]
        for at in range(ppm.ORDER, len(path))
    }
    runs, place = np.unique(grams & 0xFFFFFF, return_inverse=True)
    short = ppm.ShortContexts(runs, np.bincount(place, counts).astype(np.int64))
    for part in range(3):
        own = (grams >> 8 & 0xFFFFFF) % 3 == part
        got = ppm.byte_costs(grams[own], counts[own], short)
        want = [cost((raw := g.to_bytes(ppm.ORDER + 1, "big"))[:-1], raw[-1]) for g in grams[own].tolist()]
        assert got == pytest.approx(want)


def test_language_scores(docs):
    held_out = F.coalesce(F.col("doc_id"), F.lit(0)) % 4 == 1
    rows = ppm.score_texts(docs, held_out).collect()
    learned = Counter()
    for i, text in odd_texts():
        if (i or 0) % 4 != 1:
            learned.update(ppm._words(text))
    total, kinds = sum(learned.values()), len(learned)
    want = Counter()
    for i, text in odd_texts():
        words = ppm._words(text)
        base = sum(math.log10((learned[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        want[i, len(words), sum(learned[w] > 0 for w in words), total, round(base, 3)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in rows) == want
    assert all(r.score < 0 for r in rows)


def test_scores_of_whole_texts_match_a_plain_trie(docs, monkeypatch):
    monkeypatch.setattr(ppm, "GROUP", 500)
    spelled = [(i, b" ".join(ppm._words(text))) for i, text in odd_texts()]
    _, cost = plain_trie([text for i, text in spelled if (i or 0) % 4 != 1])
    want = []
    for i, text in spelled:
        path = bytes(ppm.ORDER) + text
        want.append((i or 0, sum(cost(path[at - ppm.ORDER : at], path[at]) for at in range(ppm.ORDER, len(path)))))
    rows = ppm.score_texts(docs, F.coalesce(F.col("doc_id"), F.lit(0)) % 4 == 1).collect()
    got = sorted((r.doc_id or 0, r.score) for r in rows)
    assert [i for i, _ in got] == [i for i, _ in sorted(want)]
    assert [score for _, score in got] == pytest.approx([score for _, score in sorted(want)], rel=1e-5)


def test_piece_ids_equal_the_library_and_decode(docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    rows = pieces.encode_pieces(docs, tokenizer("piece_bpe_32k.model")).collect()
    assert all(r.round_trip for r in rows)
    assert Counter((r.doc_id, *r.ids) for r in rows) == Counter((i, *(library.encode(t) if t else ())) for i, t in odd_texts())


def test_fingerprints_locate_edits(spark, docs):
    rows = spark.createDataFrame([("a b\nc d\n\ne f", "a b\nc x\n\ne f"), ("same", "same")], "a string, b string")
    marks = rows.select(merkle.fingerprint(F.col("a")).alias("a"), merkle.fingerprint(F.col("b")).alias("b"))
    found = marks.select(merkle.edited_paragraphs(F.col("a"), F.col("b")), merkle.likeness(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in found][1] == ([], 1.0) and found[0][0] == ["0.1"] and 0 < found[0][1] < 1

    order = sorted(odd_texts(), key=lambda row: (row[0] is None, -(row[0] or 0), row[1] or ""))
    want = Counter()
    for at, (i, text) in enumerate(order):
        text, following = text or "", order[(at + 1) % len(order)][1] or ""
        third = len(text) // 3
        want[i, len(text), hashlib.sha256((text[: len(text) - third] + following[:third]).encode()).hexdigest()] += 1
    rows = merkle.compare_with_edits(docs).collect()
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in rows) == want
    marks = {}
    for r in docs.join(merkle.compare_with_edits(docs).select("doc_id", F.col("fingerprint").alias("mark")), "doc_id").collect():
        assert marks.setdefault(r.text or "", r.mark) == r.mark


@pytest.mark.parametrize(
    ("before", "after", "places"),
    [
        ("a\nb\nc\n\nd", "a\nnew\nb\nc\n\nd", ["0.1"]),
        ("a\nb\nc\n\nd", "a\nc\n\nd", ["0.1"]),
        ("a\nb\n\nc\n\nd", "a\nb\n\nnew\nlines\n\nc\n\nd", ["1.0", "1.1"]),
        ("a\nb\nc\nd\n\ne", "x\nb\nc\ny\n\nz", ["0.0", "0.3", "1.0"]),
        ("a\na\na", "a\na\na\na", ["0.3"]),
        ("", "a\nb", ["0.0", "0.1"]),
        ("a\nb", "", ["0.0"]),
        (None, "", []),
    ],
)
def test_inserted_paragraphs_mark_no_others(spark, before, after, places):
    marks = spark.createDataFrame([(before, after)], "a string, b string").select(
        *(merkle.fingerprint(F.col(c)).alias(c) for c in "ab")
    )
    assert marks.select(merkle.edited_paragraphs(F.col("a"), F.col("b"))).first()[0] == places


def test_next_rows_of_keys_beyond_double_precision(spark):
    rng = random.Random(11)
    keys = sorted({rng.randrange(-(2**63), 2**63) for _ in range(400)} | {2**63 - 1 - i for i in range(50)}, reverse=True)
    frame = spark.createDataFrame([(k, str(k)) for k in keys], "id long, name string").repartition(3)
    got = {r.id: r.next_name for r in merkle.with_next(frame, "id", ["name"], 16).collect()}
    assert got == {k: str(keys[(at + 1) % len(keys)]) for at, k in enumerate(keys)}


def test_chats_keep_the_longest_snapshots(spark):
    turns = ["hi", "hello", "how", "fine", "bye"]

    def log(conv: int | None, said: list[str | None]) -> list[tuple]:
        return [(conv, k, ("user", "assistant")[k % 2], text) for k, text in enumerate(said)]

    rows = [*log(1, turns[:2]), *log(2, turns[:4]), *log(3, turns), *log(4, turns), *log(5, ["hi", None]), *log(6, ["hello", "hi"])]
    rows += [*log(6, ["hello", "hi"]), *log(None, turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in chat.format_chats(frame).collect()}
    assert {i: v[:2] for i, v in got.items()} == {3: (5, 2), 5: (2, 1), 6: (2, 1)}
    assert got[6][2] == "<|user|>\nhello\n<|assistant|>\nhi\n"
    assert chat.format_chats(frame.where("false")).count() == 0


def test_maximal_chats_equal_brute_force(spark):
    rng = random.Random(8)
    logs = {i: [(rng.choice("ua"), rng.choice(["x", "y"])) for _ in range(rng.randint(1, 6))] for i in range(150)}
    frame = spark.createDataFrame(
        [(i, k, *turn) for i, said in logs.items() for k, turn in enumerate(said)],
        "conv_id long, turn long, role string, text string",
    )
    copies: dict[tuple, list[int]] = {}
    for i, said in logs.items():
        copies.setdefault(tuple(said), []).append(i)
    begun = {said[:n] for said in copies for n in range(len(said))}
    want = {
        (min(ids), len(said), len(ids), "".join(f"<|{role}|>\n{text}\n" for role, text in said))
        for said, ids in copies.items() if said not in begun
    }
    assert {(r.conv_id, r.n_turns, r.n_copies, r.text) for r in chat.format_chats(frame).collect()} == want


def test_url_rules_and_held_out_accuracy(spark):
    rng = random.Random(8)

    def url(bad: bool) -> str:
        host = f"{rng.choice(['casino', 'spam', 'pills'])}-{rng.choice(WORDS)}" if bad else "-".join(rng.sample(WORDS, 2))
        return f"https://{host}.example.net/{rng.choice(WORDS)}/{rng.randint(1, 999)}"

    labelled = [(url(i % 2 == 0), i % 2 ^ 1) for i in range(400)]
    model = urls.train_url_model(spark.createDataFrame(labelled, "url string, blocked int"))
    asked = [(i, url(i % 2 == 0)) for i in range(200)]
    odd = [(1000, None), (1001, "no scheme"), (1002, "http://WWW.Shop.ORG/a?x#y"), (1003, "http://example.org/es/1"), (1004, "http://norg/")]
    rules = [("allow", "org/"), ("block", "example.org/es/")]
    pages = spark.createDataFrame(asked + odd, "page_id long, url string")
    rows = {r.page_id: r for r in urls.judge_urls(pages, rules, model).collect()}
    assert sum((rows[i].verdict == "block") == (i % 2 == 0) for i, _ in asked) >= 190
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i, _ in odd] == [
        ("", "", None), ("", "", None), ("www.shop.org", "/a", "org/"), ("example.org", "/es/1", "example.org/es/"), ("norg", "/", None)]
    assert (rows[1002].verdict, rows[1003].verdict) == ("allow", "block")
