"""Stages of the corpus pipeline, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, _key int"
WORDS = [a + b for a in ("mar", "tel", "osk", "vin", "dru", "pal") for b in ("en", "ow", "ita", "ush", "er", "an", "ic", "oma")]
COMMON = "the of and to in is that for it was".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(COMMON if i % 2 else WORDS) for i in range(n))


def frame(spark, texts: list[tuple[int | None, str | None]]):
    rows = [(i, t, "en", f"s{i}", len(t or ""), "k", 1) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rng() -> random.Random:
    return random.Random(12)


def test_prose_stays_and_junk_goes(spark, rng):
    clean = [(i, prose(rng, 80)) for i in range(30)]
    junk = [(100, None), (101, ""), (102, "too short"), (103, "again and again " * 40), (None, None)]
    docs = frame(spark, clean + junk)
    kept = stages.keep_prose(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(30))


def test_one_of_near_copies_stays(spark, rng):
    long = prose(rng, 400)
    texts = [(i, prose(rng, 60)) for i in range(8)] + [(20, long), (21, long), (22, long + " end"), (22, long + " end")]
    texts += [(30, None), (31, ""), (30, None)]
    docs = frame(spark, texts)
    kept = stages.keep_one_of_near_copies(spark, docs, "")
    ids = sorted(r.doc_id for r in kept.collect())
    assert kept.columns == docs.columns
    assert [i for i in ids if i < 8] == list(range(8))
    assert len([i for i in ids if 20 <= i < 30]) == 1 and len([i for i in ids if i >= 30]) == 1


def test_shared_passages_of_54_words_are_cut(spark, rng):
    passage = prose(rng, 54)
    assert stages.PASSAGE <= len(passage) < 400
    before, after = prose(rng, 70), prose(rng, 70)
    clean = [(i, prose(rng, 90)) for i in range(5)]
    shared = [(10, f"{before} {passage} end"), (11, f"start {passage} {after}"), (12, passage)]
    docs = frame(spark, clean + shared + [(13, None), (14, "")])
    got = {r.doc_id: r for r in stages.cut_repeated_passages(spark, docs, "").collect()}
    assert {i: got[i].text for i, _ in clean} == dict(clean)
    assert passage not in got[10].text + got[11].text and before in got[10].text and after in got[11].text
    assert all(r.n_chars == len(r.text) and r.source == f"s{r.doc_id}" and r._key == 1 for r in got.values())
    assert set(got) == {*range(5), 10, 11}


def test_all_stages_keep_empty_tables_empty(spark):
    docs = frame(spark, [])
    for _, stage in stages.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.count() == 0


def test_packing_takes_every_document(spark, rng):
    texts = [(i, prose(rng, 200)) for i in range(12)]
    packed = stages.pack(spark, frame(spark, texts), "").collect()
    assert {r.doc_id for r in packed} == set(range(12))
    ends = sorted((r.sequence_id, r.offset, r.offset + r.length) for r in packed)
    for (sequence, _, end), (following, start, _) in zip(ends, ends[1:]):
        assert start == (end if following == sequence else 0)
    assert max(end for *_, end in ends) <= 1024
