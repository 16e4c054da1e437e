"""Quality rules: repetition and length guards, then distance from real prose.

Each text gives two histograms: its characters by class, and its words by the
common words of a language. Their Jensen-Shannon distances to the histograms
of each language over the whole corpus tell prose from symbol noise, shouting,
word lists and other junk.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspan.llm.texts import map_chunks, utf8

#: Frequent function words by language; every other word counts as "other".
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in a is that for it as was with be by on not he this are or his from at which but have an",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se",
}

#: Character classes, by UTF-8 byte; characters of other scripts count by their
#: first byte. Digits are left out: a phone number or key makes no text junk.
CHAR_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "space": b" \t\n\r\x0b\x0c",
    "stop": b".,;:'\"()-",
    "mark": b"!?",
    "symbol": bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"()-!?"),
    "other": bytes(range(0xC0, 0x100)),
}
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"

#: Greatest distance of prose: of its characters plus half that of its words.
MAX_DISTANCE = 0.3
#: With fewer words their histogram says nothing, and only characters count.
WORDS_FOR_WORD_RULE = 40
MAX_CHAR_DISTANCE = 0.35

#: Distinct texts that make a language's median reliable.
TEXTS_FOR_REFERENCE = 10
#: Texts of a language with fewer are compared with other languages, which share
#: their mix of characters but not their words.
MAX_FOREIGN_CHAR_DISTANCE = 0.2

PROFILE = (
    "doc_id long, lang string, likely string, text_key binary, n_words long, word_chars long, n_symbols long, "
    "n_dup_lines long, n_repeat_words long, chars array<int>, words array<int>"
)


def _repeated_words(words: list[bytes], window: int = 8) -> int:
    """Words inside a window of words that occurs twice or more, compared exactly."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    grams = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    width = 1
    while width < window:  # name pairs of equal runs until a name stands for the window
        kinds = int(grams.max()) + 1
        pairs = grams[:-width] * kinds + grams[width:]
        names, grams, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(names) == len(pairs):
            return 0
        width *= 2
    starts = np.flatnonzero(counts[grams] > 1)
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + window, -1)
    return int((np.cumsum(cover) > 0).sum())


def _profiler():
    languages = {name: words.encode().split() for name, words in COMMON_WORDS.items()}
    known = sorted({w for words in languages.values() for w in words})
    classes = np.zeros((256, len(CHAR_CLASSES)), np.int64)
    for i, members in enumerate(CHAR_CLASSES.values()):
        classes[list(members), i] = 1

    def likely(freq: Counter) -> str | None:
        """The language whose common words occur most often, if any does."""
        found = {name: sum(freq[w] for w in words) for name, words in languages.items()}
        best = max(found, key=found.get)
        return best if found[best] else None

    def profile(ids: list, langs: list, texts: list) -> dict[str, list]:
        out: dict[str, list] = {c.split()[0]: [] for c in PROFILE.split(", ")}
        out["doc_id"], out["lang"] = ids, [lang or None for lang in langs]
        for lang, text in zip(langs, texts):
            raw = utf8(text)
            words = raw.split()  # bytes split at ASCII white space only
            seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
            lines = Counter(line for line in raw.split(b"\n") if line.split()) if b"\n" in raw else {}
            freq = Counter(raw.lower().split())
            common = [freq[w] for w in known]
            out["likely"].append(None if lang else likely(freq))
            out["text_key"].append(hashlib.sha256(raw).digest())
            out["n_words"].append(len(words))
            out["word_chars"].append(len(text or "") - int(seen[list(SPACES)].sum()))
            out["n_symbols"].append(int(seen[list(SYMBOLS)].sum()))
            out["n_dup_lines"].append(sum(n - 1 for n in lines.values()))
            out["n_repeat_words"].append(_repeated_words(words))
            out["chars"].append((seen @ classes).tolist())
            out["words"].append([*common, len(words) - sum(common)])
        return out

    return profile


def _shares(counts: str):
    """A histogram column as shares of its total."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: F.when(total > 0, x / total).otherwise(0.0))


def _distance(p, q):
    """Jensen-Shannon distance (base 2) of two columns of shares."""

    def part(x, middle):
        return F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def _usual_histogram(column: str, size: int):
    """The median share of every class: junk among the texts hardly moves it."""
    return F.array(*(F.percentile_approx(F.col(column)[i], 0.5, 1000) for i in range(size)))


def judge_quality(docs: DataFrame, min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """Judge every text: its counts, distances, `base_failed` and `kept`.

    `base_failed`: fewer than `min_words` words, or more than `max_repeated`
    percent of them in repeated 8-word windows. A text that passes is kept if
    its character histogram, and from WORDS_FOR_WORD_RULE words on its
    common-word histogram too, lies near the median of its language, taken over
    all distinct passing texts of equal `lang`, however often each occurs.

    A text with a null or empty `lang` may be in any language, so the nearest
    median decides. So it does, by characters alone, for a language with fewer
    than TEXTS_FOR_REFERENCE distinct texts. Where no language with a `lang` has
    enough texts, the common words tell which texts without one belong together.

    One row per input row, repeated rows included. Null and empty texts have
    no words and fail; null ids stay null; other columns are ignored.
    """
    profiles = map_chunks(docs.select("doc_id", "lang", "text"), _profiler, PROFILE).withColumn(
        "base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    )
    # Read twice, for the references and for the verdicts: keep it, it is small.
    profiles = profiles.checkpoint()
    shares = profiles.withColumns({"chars": _shares("chars"), "words": _shares("words")})
    n_known = len({w for words in COMMON_WORDS.values() for w in words.split()})
    distinct = profiles.where("not base_failed").select("lang", "likely", "text_key", "chars", "words").distinct()
    references = (
        distinct.withColumns({"chars": _shares("chars"), "words": _shares("words")})
        .groupBy("lang", "likely")
        .agg(
            F.least(F.count("*"), F.lit(TEXTS_FOR_REFERENCE)).alias("n_texts"),
            _usual_histogram("chars", len(CHAR_CLASSES)).alias("chars"),
            _usual_histogram("words", n_known + 1).alias("words"),
        )
        .select(
            "lang", F.struct("n_texts", F.col("lang").isNotNull().alias("named")).alias("rank"),
            _shares("chars").alias("chars"), _shares("words").alias("words"),
        )
    )
    # One row with a few numbers for each language, so every task can have it.
    references = references.agg(F.collect_list(F.struct("*")).alias("all"), F.max("rank").alias("top")).select(
        F.filter("all", lambda r: r["rank"] == F.col("top")).alias("references")
    )
    own = F.filter("references", lambda r: r["lang"] == F.col("lang"))
    foreign = F.col("lang").isNotNull() & (F.size(own) == 0)
    by_words = (F.col("n_words") >= WORDS_FOR_WORD_RULE) & ~F.col("foreign")

    def compare(reference):
        chars, words = _distance("chars", reference["chars"]), _distance("words", reference["words"])
        return F.struct(F.when(by_words, chars + words / 2).otherwise(chars).alias("far"), chars.alias("chars"), words.alias("words"))

    judged = (
        shares.crossJoin(F.broadcast(references))
        .withColumn("foreign", foreign)
        .withColumn("references", F.when(F.col("lang").isNull() | F.col("foreign"), F.col("references")).otherwise(own))
        .withColumn("nearest", F.array_min(F.transform("references", compare)))
    )
    limit = F.when(by_words, MAX_DISTANCE).when(F.col("foreign"), MAX_FOREIGN_CHAR_DISTANCE).otherwise(MAX_CHAR_DISTANCE)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("nearest.far") <= limit, F.lit(False))).alias("kept"),
        F.col("nearest.chars").alias("char_distance"), F.col("nearest.words").alias("word_distance"),
    )
