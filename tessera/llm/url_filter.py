"""Allow or block URLs by host and path: rules first, then a logistic regression.

The regression sees hashed character n-grams of host and path. It is trained on a small
labelled table.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import free_name, positions
from tessera.sinks.tables import stored

NGRAM = 4
FEATURES = 1 << 14
MAX_TRAINING_URLS = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule (rule, verdict) that fits, or null.

    ``rules`` are pairs like ``("example.org/es/", "block")``. A rule fits its host and
    all subdomains if the path starts with the rule's path.
    """
    fit = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        at = rule.index("/")
        fits = ((host == rule[:at]) | host.endswith("." + rule[:at])) & path.startswith(rule[at:])
        fit = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fit)
    return fit


def _vectors(urls: DataFrame, name: str, to: str) -> DataFrame:
    """Add the hashed n-grams of the text column ``name`` as the vector column ``to``."""
    grams = free_name(urls, "url_grams")
    cut = F.transform(positions(F.length(name) - (NGRAM - 1)), lambda i: F.substring(F.col(name), i + 1, F.lit(NGRAM)))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol=grams, outputCol=to) \
        .transform(urls.withColumn(grams, cut)).drop(grams)


def train(labelled: DataFrame, max_urls: int = MAX_TRAINING_URLS) -> LogisticRegressionModel | float:
    """A model from a table (url, blocked), blocked being 0 or 1.

    Distinct pairs are used, at most ``max_urls`` of them, chosen by hash. If only one
    label occurs, it is returned as every url's score; without any row, the score is 0.
    """
    rows = labelled.where("blocked is not null").select(
        _page(host_of(F.col("url")), path_of(F.col("url"))).alias("page"),
        F.col("blocked").cast("double").alias("label")).distinct() \
        .orderBy(F.xxhash64("page", "label"), "page", "label").limit(max_urls)
    vectors = stored(rows, "labelled-urls")
    seen = [r["label"] for r in vectors.select("label").distinct().collect()]
    if len(seen) < 2:
        return seen[0] if seen else 0.0
    regression = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return regression.fit(_vectors(vectors, "page", "features"))


def _page(host: Column, path: Column) -> Column:
    return F.concat(F.lit("^"), host, path, F.lit("$"))


def judge(pages: DataFrame, rules: list[tuple[str, str]], model: LogisticRegressionModel | float) -> DataFrame:
    """``pages`` with host, path, rule, verdict and block_score (0 to 1) for the column ``url``.

    The rule's verdict holds where a rule fits; elsewhere the score decides, at 0.5. All
    rows are kept. Urls that are null or lack ``://`` have an empty host and path and are
    judged by the score. Columns of those names in the input are replaced.
    """
    new = ("host", "path", "rule", "verdict", "block_score")
    kept = [c for c in pages.columns if c.lower() not in new]
    rule, page, vector, chance = (free_name(pages, f"url_{x}") for x in ("rule", "page", "vector", "chance"))
    parts = pages.select(*kept, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")) \
        .withColumn(rule, matching_rule(F.col("host"), F.col("path"), rules)) \
        .withColumn(page, _page(F.col("host"), F.col("path")))
    if isinstance(model, float):
        scored = parts.withColumn("block_score", F.lit(model))
    else:
        model = model.copy().setFeaturesCol(vector).setProbabilityCol(chance).setRawPredictionCol("").setPredictionCol("")
        scored = model.transform(_vectors(parts, page, vector)) \
            .withColumn("block_score", vector_to_array(chance)[1])
    return scored.select(
        *kept, "host", "path", F.col(f"{rule}.rule").alias("rule"),
        F.coalesce(F.col(f"{rule}.verdict"),
                   F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")).alias("verdict"),
        "block_score")
