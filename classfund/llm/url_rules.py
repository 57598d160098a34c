"""URL filtering: a short list of host and path rules, and token rules mined from labelled URLs.

The list decides the URLs it covers. For the others, frequent-pattern mining (MLlib's FP-growth)
finds combinations of URL tokens that mostly lead to bad pages. A combination becomes a rule by its
support and confidence. An inverted index from each rule's rarest token leads from a URL to the few
rules that can fit it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_documents

LISTED = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BAD = "label:bad"
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Rule = tuple[frozenset[str], float]


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty for a null url or one without it."""
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(_after_scheme(url), r"(?s)^([^/?#]*)", 1), ASCII_UPPER, ASCII_LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), r"(?s)^[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest rule that covers a URL: its host or a parent domain, and the start of its path."""
    cases = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, folder = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + folder)
        cases.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*cases, F.lit(None).cast("string"))


def url_tokens(url: Column) -> Column:
    """Distinct lower-case words of a URL; numbers all count as ``0``, host words keep their place."""
    rest = _after_scheme(url)
    words = lambda text, mark: F.transform(
        F.filter(F.split(F.regexp_replace(F.lower(text), r"[0-9]+", "0"), r"[^\p{L}\p{N}-]+"), lambda w: w != ""),
        lambda w: F.concat(F.lit(mark), w))
    return F.array_distinct(F.concat(words(host_of(url), "host:"), words(F.regexp_replace(rest, "^[^/?#]*", ""), "")))


def mine_rules(urls: DataFrame, min_support: float = 0.002, min_confidence: float = 0.5,
               min_pages: int = 20) -> list[Rule]:
    """Token combinations that mark bad pages, from rows with ``url`` and boolean ``bad``.

    A rule's tokens occur together with the bad label in at least ``min_support`` of the labelled
    URLs (and in ``min_pages`` of them), which bounds the number of rules at any corpus size, and at least ``min_confidence`` of the
    URLs that have them are bad. A rule is pruned if a part of it is as confident. Null labels are left out.
    """
    known = urls.where(F.col("bad").isNotNull()).select(F.array_union(
        F.coalesce(url_tokens(F.col("url")), F.array().cast("array<string>")),
        F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))).alias("items"))
    support = max(min_support, min_pages / max(1, known.count()))
    if support > 1:
        return []
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(known)
    rows = model.associationRules.where(F.col("consequent")[0] == BAD).select("antecedent", "confidence").collect()
    kept: list[Rule] = []
    for row in sorted(rows, key=lambda r: (len(r["antecedent"]), -r["confidence"], sorted(r["antecedent"]))):
        tokens = frozenset(row["antecedent"])
        if not any(part <= tokens and confidence >= row["confidence"] for part, confidence in kept):
            kept.append((tokens, row["confidence"]))
    return kept


def mined_confidence(url: Column, rules: list[Rule]) -> Column:
    """The highest confidence of the rules whose tokens a URL has; null if there is none."""
    spread = Counter(token for tokens, _ in rules for token in tokens)
    index: dict[str, list[Rule]] = defaultdict(list)
    for tokens, confidence in rules:
        index[min(tokens, key=lambda t: (spread[t], t))].append((tokens, confidence))

    @F.pandas_udf("double")
    def look_up(urls: pd.Series) -> pd.Series:
        def best(words) -> float | None:
            own = set(words) if words is not None else set()
            return max((c for w in own if w in index for tokens, c in index[w] if tokens <= own), default=None)

        return pd.Series([best(w) for w in urls], dtype="float64")

    return look_up(url_tokens(url)) if rules else F.lit(None).cast("double")


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Pages with the label of the document they publish, whose id is the last number of the path."""
    number = F.regexp_extract(path_of(F.col("url")), r"([0-9]{1,18})[^0-9]*$", 1)
    return (pages.select("url", number.try_cast("long").alias("doc_id"))
            .join(labels.select("doc_id", (F.col("quality") == 0).alias("bad")), "doc_id").select("url", "bad"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, list rule and verdict of every page; what no rule blocks is allowed."""
    pages = read_documents(spark, root, "pages").select("page_id", "url")
    rules = mine_rules(labelled_urls(pages, read_documents(spark, root, "labels")))
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                          mined_confidence(F.col("url"), rules).alias("confidence"))
    judged = judged.withColumn("rule", listed_rule(F.col("host"), F.col("path"), LISTED))
    by_list = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in LISTED.items()])
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        by_list, F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"), "confidence")
