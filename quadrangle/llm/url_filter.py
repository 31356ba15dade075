"""URL filter: host and path rules first, boosted trees on lexical features for the rest.

The trees learn from labelled URLs.  A third of these is held out, and trees
that judge them no better than the commoner label would are not used.

Built from Spark's own functions and its gradient-boosted trees, so no Python
runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: At most this many labelled URLs train the trees; they are those with the smallest hashes.
TRAINING_URLS = 20_000

LEXICAL = ["url_length", "host_length", "host_labels", "depth", "digit_ratio", "entropy",
           "parameters", "hyphens", "host_suffix_rate", "path_start_rate"]


@dataclass(frozen=True)
class UrlRule:
    """Verdict for a host with its subdomains and the paths that begin with ``path``."""
    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def with_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty for null or without ``://``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    return pages.withColumns({"host": F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER),
                              "path": F.regexp_extract(url, PARTS, 2)})


def matching_rule(rules: list[UrlRule]) -> Column:
    """Struct of the longest rule that fits and its verdict, else null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda rule: len(rule.text)):
        host = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        found = F.when(host & F.col("path").startswith(rule.path),
                       F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters in bits; 0 for an empty one."""
    size = F.greatest(F.length(text), F.lit(1))
    each = F.array_distinct(F.split(text, ""))
    return F.aggregate(each, F.lit(0.0), lambda total, char: total + F.when(
        F.length(char) > 0, -(F.length(text) - F.length(F.replace(text, char, F.lit("")))) / size
        * F.log2((F.length(text) - F.length(F.replace(text, char, F.lit("")))) / size)).otherwise(0.0))


def with_lexical_features(urls: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.length(url)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return urls.withColumns({
        "url_length": length.cast("double"),
        "host_length": F.length("host").cast("double"),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
        "entropy": entropy(url),
        "parameters": F.regexp_count(query, F.lit("[^&]+")).cast("double"),
        "hyphens": F.regexp_count(url, F.lit("-")).cast("double"),
        "host_suffix": F.substring_index("host", ".", -1),
        "path_start": F.regexp_extract("path", "^/([^/]*)/", 1)})


def blocked_rates(labelled: DataFrame, part: str, name: str) -> DataFrame:
    """Number of URLs and of blocked ones for each value of ``part``."""
    return labelled.groupBy(part).agg(F.sum("label").alias(f"{name}_blocked"), F.count("*").alias(f"{name}_seen"))


@dataclass(frozen=True)
class UrlModel:
    """Trained trees and what is known of host suffixes and first path segments."""
    trees: GBTClassificationModel
    suffixes: DataFrame
    path_starts: DataFrame
    common: float

    def with_score(self, urls: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a URL (with its parts) is to be blocked."""
        rows = assemble(with_lexical_features(urls), self.suffixes, self.path_starts, self.common)
        return (self.trees.transform(rows).withColumn("score", vector_to_array("probability")[1])
                .select(*urls.columns, "score"))


def assemble(urls: DataFrame, suffixes: DataFrame, path_starts: DataFrame, common: float,
             own: Column | None = None) -> DataFrame:
    """Add ``features``.  Rates are drawn to the common share where few URLs are known.

    ``own`` is the label of rows that the rates were counted on; it is taken
    out again, so that no row tells its own label.
    """
    rows = urls.join(suffixes, "host_suffix", "left").join(path_starts, "path_start", "left")
    for name in ("host_suffix_rate", "path_start_rate"):
        blocked, seen = (F.coalesce(f"{name}_{part}", F.lit(0)) for part in ("blocked", "seen"))
        if own is not None:
            blocked, seen = blocked - own, seen - 1
        rows = rows.withColumn(name, (blocked + 5 * common) / (seen + 5))
    return VectorAssembler(inputCols=LEXICAL, outputCol="features").transform(rows)


def fit(sample: DataFrame, common: float, trees: int) -> UrlModel:
    """Trees for labelled URLs with their lexical features."""
    suffixes = blocked_rates(sample, "host_suffix", "host_suffix_rate").checkpoint()
    path_starts = blocked_rates(sample, "path_start", "path_start_rate").checkpoint()
    classifier = GBTClassifier(maxIter=trees, maxDepth=4, seed=17, labelCol="label")
    rows = assemble(sample, suffixes, path_starts, common, F.col("label"))
    return UrlModel(classifier.fit(rows), suffixes, path_starts, common)


def train(urls: DataFrame, rows: int = TRAINING_URLS, trees: int = 10) -> UrlModel | None:
    """Boosted trees from URLs with their parts and a ``label``: 1 to block, 0 to allow.

    Repeated URLs count once, by their highest label.  A third of the URLs is
    held out.  There is no model without labelled URLs of both kinds, or if
    the trees are right on the held-out ones no more often than their commoner
    label is.
    """
    sample = (urls.where("label IS NOT NULL AND url IS NOT NULL").groupBy("url", "host", "path")
              .agg(F.max("label").alias("label")).orderBy(F.xxhash64("url"), "url").limit(rows))
    sample = (with_lexical_features(sample)
              .withColumn("held_out", F.pmod(F.xxhash64("url", F.lit("part")), F.lit(3)) == 0).checkpoint())
    learned = sample.where("NOT held_out").drop("held_out")
    common = learned.agg(F.avg("label")).first()[0]
    if common in (None, 0.0, 1.0):
        return None
    model = fit(learned, common, trees)
    right, blocked, total = (model.with_score(sample.where("held_out").select("url", "host", "path", "label"))
                             .agg(F.count_if((F.col("score") > 0.5) == (F.col("label") == 1)),
                                  F.count_if(F.col("label") == 1), F.count("*")).first())
    return model if right > max(blocked, total - blocked) else None


def visible_text(html: Column) -> Column:
    """A page's text: markup, scripts and styles become spaces."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def junk_label(html: Column) -> Column:
    """1 if over a tenth of a page's visible characters are symbols or it has under 50 words, 0 if not, null for null."""
    text = visible_text(html)
    letters = F.regexp_count(text, F.lit(r"\S"))
    return ((10 * F.regexp_count(text, F.lit(r"[#*$%&|<>]")) > letters)
            | (F.regexp_count(text, F.lit(r"\S+")) < 50)).cast("double")


def labelled_by_content(pages: DataFrame, rows: int = TRAINING_URLS) -> DataFrame:
    """At most ``rows`` URLs, those with the smallest hashes, labelled by what their pages hold.

    Of pages with the same URL, the one with the smallest ``page_id`` counts.
    """
    ids = (pages.where("url IS NOT NULL AND html IS NOT NULL").groupBy("url").agg(F.min("page_id").alias("page_id"))
           .orderBy(F.xxhash64("url"), "url").limit(rows))
    return (pages.join(F.broadcast(ids), ["url", "page_id"], "left_semi")
            .select("url", junk_label(F.col("html")).alias("label")))


def judge_urls(pages: DataFrame, rules: list[UrlRule], labelled: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every page.

    The longest rule that fits decides.  Any other page is blocked if the
    trees, trained on ``labelled`` (url, label), score it above one half.  Null
    urls have no host and are judged by the trees like any other.  If nothing
    could be learned from the labels, all other pages are allowed with score 0.
    """
    parts = with_parts(pages.select("page_id", "url")).withColumn("found", matching_rule(rules))
    model = train(with_parts(labelled.select("url", "label")))
    scored = model.with_score(parts) if model else parts.withColumn("score", F.lit(0.0))
    return scored.select("page_id", "url", "host", "path", F.col("found.text").alias("rule"), F.coalesce(
        "found.verdict", F.when(F.col("score") > 0.5, "block").otherwise("allow")).alias("verdict"), "score")
