"""Document fingerprints: a Merkle tree over sections, paragraphs and phrases.

A text is cut into sections at blank lines, into paragraphs at line ends and
into phrases of a few words. Phrases are hashed and every branch hashes its
children, so equal roots mean equal texts, and comparing branches from the
root down leads to the edited places. A fingerprint is a string: the root,
then `:`, then sections parted by `/`, paragraphs parted by `.`, and eight hex
digits for each phrase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Up to four words with the spaces after them; every character is in one phrase.
PHRASE = r"(?:[^ ]+ *| +){1,4}"
#: Short paragraphs are cut finer, so that small texts can be partly alike too.
SHORT_PARAGRAPH, SHORT_PHRASE = 32, r".{1,4}"


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text; a null text counts as empty."""
    tree = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n\n", -1),
        lambda section: F.transform(
            F.split(section, "\n", -1),
            lambda paragraph: F.transform(
                F.when(
                    F.length(paragraph) <= SHORT_PARAGRAPH,
                    F.regexp_extract_all(paragraph, F.lit("(?s)" + SHORT_PHRASE), F.lit(0)),
                ).otherwise(F.regexp_extract_all(paragraph, F.lit(PHRASE), F.lit(0))),
                lambda phrase: F.lower(F.lpad(F.hex(F.xxhash64(phrase)), 16, "0")),
            ),
        ),
    )
    # Branches hash the full phrase hashes; the listed leaves are shortened.
    sections = F.transform(
        tree, lambda s: F.md5(F.array_join(F.transform(s, lambda p: F.md5(F.array_join(p, ""))), ""))
    )
    leaves = F.transform(
        tree,
        lambda s: F.array_join(
            F.transform(s, lambda p: F.array_join(F.transform(p, lambda h: F.substring(h, 1, 8)), "")), "."
        ),
    )
    return F.concat(F.md5(F.array_join(sections, "")), F.lit(":"), F.array_join(leaves, "/"))


def _leaves(mark: Column) -> Column:
    return F.regexp_extract_all(F.substring(mark, 34, 2**31 - 34), F.lit("[0-9a-f]{8}"), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of phrases that two fingerprints have in common, from 0 to 1.

    1 for equal roots; otherwise twice the distinct common phrases over the
    distinct phrases of both (Dice coefficient).
    """
    one, other = F.array_distinct(_leaves(a)), F.array_distinct(_leaves(b))
    common = 2.0 * F.size(F.array_intersect(one, other)) / F.greatest(F.size(one) + F.size(other), F.lit(1))
    return F.when(F.substring(a, 1, 32) == F.substring(b, 1, 32), 1.0).otherwise(common)


def _changed_places(old: Column, new: Column) -> Column:
    """Places of `new` that differ from `old`, apart from their common start and end.

    Between these, entries are compared one by one if both arrays have equally
    many, and all are changed otherwise. Where entries are only missing, it is
    the place at which they stood.
    """

    def alike(x: Column, y: Column) -> Column:
        """Number of equal entries at the start."""
        shorter = F.least(F.size(x), F.size(y))
        other = F.filter(F.sequence(F.lit(0), shorter), lambda i: (i == shorter) | (F.get(x, i) != F.get(y, i)))
        return F.get(other, F.lit(0))

    start = alike(old, new)
    end = F.least(alike(F.reverse(old), F.reverse(new)), F.least(F.size(old), F.size(new)) - start)
    last = F.greatest(F.size(new) - end - 1, start)
    one_by_one = F.size(old) == F.size(new)
    return F.when(old == new, F.array().cast("array<int>")).otherwise(
        F.filter(F.sequence(start, last), lambda i: ~one_by_one | (F.get(old, i) != F.get(new, i)))
    )


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Places "section.paragraph" (from 0) of the text of `b` that were edited since `a`.

    Sections are compared first, and paragraphs within those that differ. An
    inserted or deleted one does not mark those after it.
    """
    s, t = (F.split(F.substring(mark, 34, 2**31 - 34), "/", -1) for mark in (a, b))

    def within(i: Column) -> Column:
        old, new = (F.split(F.coalesce(F.get(x, i), F.lit("")), r"\.", -1) for x in (s, t))
        places = F.when(F.size(s) == F.size(t), _changed_places(old, new)).otherwise(F.sequence(F.lit(0), F.size(new) - 1))
        return F.transform(places, lambda j: F.concat(i.cast("string"), F.lit("."), j.cast("string")))

    return F.flatten(F.transform(_changed_places(s, t), within))


def _range_of(key: str, heads: list[int]) -> Column:
    """Position of the last of the descending `heads` at or above the key, by binary search."""
    steps = [2**i for i in reversed(range(len(heads).bit_length()))]
    firsts = F.array(*map(F.lit, heads))
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda low, step: F.when(F.get(firsts, low + step) >= F.col(key), low + step).otherwise(low),
    )


def with_next(frame: DataFrame, key: str, columns: list[str], buckets: int) -> DataFrame:
    """Adds `next_<column>` from the row after, by descending `key`, first after last.

    Rows go to ranges of keys and are ordered there; the first row of a range
    is also sent to the range before it, so no range has to see another. Ties
    are ordered by `columns`, null keys come last.
    """
    lowest = -(2**63)
    ranked = frame.withColumn("_at", F.coalesce(F.col(key).cast("long"), F.lit(lowest)))
    top = ranked.agg(F.max("_at")).first()[0]
    shares = [i / buckets for i in range(1, buckets)]
    cuts = ranked.approxQuantile("_at", shares, 0.2 / buckets) if top is not None and shares else []
    heads = sorted({top if top is not None else 0, *(min(int(c), top) for c in cuts)}, reverse=True)
    if cuts:
        # Cuts are doubles, which miss large keys: the greatest key of each range is exact.
        greatest = ranked.groupBy(_range_of("_at", heads).alias("range")).agg(F.max("_at").alias("head"))
        heads = sorted((row["head"] for row in greatest.collect()), reverse=True)
    firsts, bucket = F.array(*map(F.lit, heads)), _range_of("_at", heads)
    here = F.struct(F.col("_bucket").alias("bucket"), F.lit(0).alias("copy"))
    before = F.struct(
        F.when(F.col("_bucket") > 0, F.col("_bucket") - 1).otherwise(len(heads) - 1).alias("bucket"), F.lit(1).alias("copy")
    )
    sent = (
        ranked.withColumn("_bucket", bucket)
        .withColumn("_to", F.explode(F.when(F.get(firsts, F.col("_bucket")) == F.col("_at"), F.array(here, before)).otherwise(F.array(here))))
    )
    order = Window.partitionBy("_to.bucket").orderBy("_to.copy", F.desc("_at"), *columns)
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return sent.withColumns(following).where("_to.copy = 0").drop("_at", "_bucket", "_to")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text with its last third replaced.

    The last third (of code points, rounded down) gives way to the beginning
    of the next text by descending doc_id. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next:
    the likeness of the text to its edit and to the next text.

    One row per input row, repeated rows included. Null texts count as empty,
    rows with a null id come last, other columns are ignored. In a table of
    one row the next text is its own.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("mark", fingerprint(F.col("text")))
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n, third = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    return (
        with_next(texts, "doc_id", ["text", "mark"], buckets)
        .withColumn("edited", edited)
        .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
        .select(
            "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
            F.col("mark").alias("fingerprint"), "edited_fingerprint",
            likeness(F.col("mark"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("mark"), F.col("next_mark")).alias("near_next"),
        )
    )
