"""URL filters: host and path rules first, then a learned judgement.

The judgement is logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled URLs used for training; a larger table is sampled down to about this.
MAX_TRAINING_URLS = 20_000
N_GRAMS = (3, 4, 5)
BUCKETS = 1 << 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without `://`."""
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, rest, group), F.lit("")) for group in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _n_grams(text: Column) -> Column:
    """All character n-grams of a text framed by line ends."""
    framed = F.concat(F.lit("\n"), text, F.lit("\n"))
    runs = [
        F.transform(
            F.when(F.length(framed) >= n, F.sequence(F.lit(1), F.length(framed) - (n - 1))).otherwise(
                F.array().cast("array<int>")
            ),
            lambda i, n=n: F.substring(framed, i, F.lit(n)),
        )
        for n in N_GRAMS
    ]
    return F.concat(*runs)


def _grams(urls: DataFrame) -> DataFrame:
    """Adds `grams`: n-grams of `host`, and of `path` marked as such."""
    path = F.transform(_n_grams(F.col("path")), lambda gram: F.concat(F.lit("/ "), gram))
    return urls.withColumn("grams", F.concat(_n_grams(F.col("host")), path))


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit on (url, blocked): `blocked` is 1 for unwanted URLs and 0 for others.

    Rows with a null label are ignored. Both labels must occur.
    """
    host, path = host_and_path(F.col("url"))
    rows = labelled.where("blocked is not null").select(
        host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("blocked")
    )
    counts = {row["blocked"]: row["n"] for row in rows.groupBy("blocked").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        raise ValueError("labelled URLs must hold both wanted and unwanted ones")
    total = sum(counts.values())
    if total > MAX_TRAINING_URLS:
        rows = rows.sample(MAX_TRAINING_URLS / total, seed=7)
    weight = F.when(F.col("blocked") == 1, total / (2 * counts[1.0])).otherwise(total / (2 * counts[0.0]))
    return Pipeline(
        stages=[
            HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True),
            LogisticRegression(labelCol="blocked", weightCol="weight", regParam=0.01, maxIter=50),
        ]
    ).fit(_grams(rows).withColumn("weight", weight))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], model: PipelineModel) -> DataFrame:
    """Allow or block every URL: page_id, host, path, rule, verdict, score.

    `rules` are (verdict, prefix), such as ("block", "example.org/ads/"): a
    rule fits its host and all subdomains if the path starts with the rule's
    path, and the longest fitting rule decides. Without one, `score`, the
    model's probability that the URL is unwanted, blocks from 0.5 on.

    One row per input row, repeated rows included. A null URL, or one without
    `://`, has an empty host and path; null ids stay null; other columns are
    ignored.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, prefix in sorted(rules, key=lambda rule: len(rule[1])):
        domain, slash, rest = prefix.partition("/")
        at_host = (F.col("host") == domain) | F.col("host").endswith("." + domain)
        found = F.struct(F.lit(prefix).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting = F.when(at_host & F.col("path").startswith(slash + rest), found).otherwise(fitting)
    score = vector_to_array("probability")[1]
    return (
        model.transform(_grams(parts.withColumn("fitting", fitting)))
        .withColumn("score", score)
        .select(
            "page_id", "host", "path", F.col("fitting.rule").alias("rule"),
            F.coalesce("fitting.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"),
            "score",
        )
    )
