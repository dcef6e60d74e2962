"""Which web addresses to crawl or keep: host rules first, then a learned classifier.

The classifier is a logistic regression on hashed character sequences of host
and path.  It learns from a small table of labelled addresses, so it also knows
hosts it has never seen by what their names are made of.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.llm.benchmark_overlap import lower_ascii

HOST_AND_PATH = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
SEQUENCE_LENGTHS = (3, 4, 5)
BUCKETS = 1 << 18
MOST_LABELLED = 10_000
# Most addresses are fine, so one of which nothing is known should pass.
ALLOWED_WEIGHT = 2.0
REGULARISATION = 0.0001


@dataclass(frozen=True)
class HostRule:
    """Blocks or allows a host with all its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty for null or without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, HOST_AND_PATH, i), F.lit("")) for i in (1, 2))
    return lower_ascii(host), path


def matching_rule(host: Column, path: Column, rules: Sequence[HostRule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, or nulls."""
    longest_first = sorted(rules, key=lambda rule: len(rule.name), reverse=True)
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in reversed(longest_first):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        name = F.when(fits, rule.name).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _with_features(urls: DataFrame) -> DataFrame:
    """Adds ``features``, the hashed character sequences of ``host`` and ``path``."""
    text = F.concat(F.lit("^"), F.col("host"), F.regexp_replace("path", "[0-9]+", "0"), F.lit("$"))
    sequences = [
        F.when(
            F.length("letters") >= n,
            F.transform(F.sequence(F.lit(1), F.length("letters") - (n - 1)), lambda at, n=n: F.substring("letters", at, F.lit(n))),
        ).otherwise(F.array().cast("array<string>"))
        for n in SEQUENCE_LENGTHS
    ]
    urls = urls.withColumn("letters", text).withColumn("sequences", F.concat(*sequences)).drop("letters")
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="sequences", outputCol="features").transform(urls).drop("sequences")


def learn_url_filter(labelled: DataFrame, *, most_rows: int = MOST_LABELLED) -> LogisticRegressionModel:
    """Fit on rows ``(url, label)``; of a larger table, ``most_rows`` of them by hash."""
    host, path = host_and_path(F.col("url"))
    rows = labelled.where("label IS NOT NULL").orderBy(F.xxhash64("url"), "url").limit(most_rows)
    weight = F.when(F.col("label") == 0, ALLOWED_WEIGHT).otherwise(1.0)
    features = _with_features(rows.select("label", weight.alias("weight"), host.alias("host"), path.alias("path")))
    return LogisticRegression(regParam=REGULARISATION, maxIter=50, standardization=False, weightCol="weight").fit(features)


def judge_urls(
    pages: DataFrame, model: LogisticRegressionModel, rules: Sequence[HostRule], *, id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """One row ``(id, host, path, rule, verdict, block_probability)`` per row of ``pages``.

    ``rule`` is null where no rule fits; the classifier decides there.  A null
    or malformed address has an empty host and path and is judged like any other.
    """
    host, path = host_and_path(F.col(f"`{url_column}`"))
    urls = pages.select(F.col(f"`{id_column}`").alias("id"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = model.transform(_with_features(urls)).withColumn("block_probability", vector_to_array("probability")[1])
    learned = F.when(F.col("block_probability") >= 0.5, "block").otherwise("allow")
    return judged.select("id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "block_probability")


def url_filter_errors(labelled: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """How the classifier alone does on rows ``(url, label)``, in one row: (urls, missed, wrongly_blocked).

    To learn how it does on unknown hosts, pass addresses of hosts that ``model`` hasn't seen.
    """
    judged = judge_urls(labelled.where("label IS NOT NULL"), model, (), id_column="label")
    blocked = F.col("verdict") == "block"
    return judged.agg(
        F.count(F.lit(1)).alias("urls"),
        F.count_if((F.col("id") == 1) & ~blocked).alias("missed"),
        F.count_if((F.col("id") == 0) & blocked).alias("wrongly_blocked"),
    )
