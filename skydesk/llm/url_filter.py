"""Block or allow URLs by rules, and by a model where no rule fits.

A rule names a host and the beginning of a path. URLs that a rule decides
teach gradient-boosted trees to judge the others by their form: lengths,
depth, digits, entropy, parameters, and how often URLs with the same host
suffix or first folder were blocked.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skydesk.llm.storage import saved

BLOCK, ALLOW = "block", "allow"
#: Parts of a URL whose share of blocked URLs is a feature.
PLACES = ["suffix", "folder"]
FORM = ["length", "host_length", "depth", "labels", "hyphens", "digits", "entropy", "parameters"]
#: A suffix or folder is known if it holds at least one in so many of the labelled URLs, so at most this many are.
KNOWN = 10_000
#: Labelled URLs of average outcome that each suffix or folder is assumed to have besides its own.
PRIOR = 20


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule such as ``example.org/en/`` fits its host and all subdomains where
    the path begins with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, begin = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + begin)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Bits a character that its own frequencies leave open."""
    size = F.length(text)

    def bits(total: Column, letter: Column) -> Column:
        share = (size - F.length(F.replace(text, letter, F.lit("")))) / size
        return total - share * F.log2(share)

    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, x: F.when(x == "", total).otherwise(bits(total, x)))


def with_form(urls: DataFrame) -> DataFrame:
    """Add the features in ``FORM``, and ``PLACES``, from ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    form = {
        "length": F.length(url),
        "host_length": F.length("host"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")),
        "labels": F.size(F.split("host", r"\.")),
        "hyphens": F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit(""))),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": entropy(url),
        "parameters": F.size(F.filter(F.split(query, "&"), lambda part: part != "")),
    }
    places = {"suffix": F.substring_index("host", ".", -1), "folder": F.get(F.split("path", "/"), F.lit(1))}
    return urls.withColumns({name: value.cast("double") for name, value in form.items()} | {k: F.coalesce(v, F.lit("")) for k, v in places.items()})


@dataclass
class Model:
    """Trees over the features, and what share of URLs was blocked by suffix and folder and in all."""

    trees: GBTClassificationModel
    shares: DataFrame
    average: float

    def with_features(self, urls: DataFrame) -> DataFrame:
        """Add a vector ``features`` to URLs that have their form."""
        for place in PLACES:
            known = self.shares.where(F.col("place") == place).select(F.col("value").alias(place), F.col("share").alias(f"{place}_share"))
            # KNOWN bounds these rows.
            urls = urls.join(F.broadcast(known), place, "left").fillna(self.average, f"{place}_share")
        columns = [*FORM, *[f"{place}_share" for place in PLACES]]
        return VectorAssembler(inputCols=columns, outputCol="features").transform(urls)


def blocked_shares(labelled: DataFrame, average: float) -> DataFrame:
    """(place, value, share) for each well-known suffix and folder."""
    places = F.explode(F.array(*[F.struct(F.lit(p).alias("place"), F.col(p).alias("value")) for p in PLACES]))
    counts = labelled.select(places.alias("at"), "blocked").groupBy("at.place", "at.value")
    counts = counts.agg(F.count("*").alias("n"), F.count_if("blocked").alias("n_blocked"))
    counts = counts.where(F.col("n") * KNOWN >= labelled.count())
    return counts.select("place", "value", ((F.col("n_blocked") + PRIOR * average) / (F.col("n") + PRIOR)).alias("share"))


def learn(labelled: DataFrame, sample: int = 20_000, trees: int = 20, depth: int = 4) -> Model | None:
    """Learn from URLs and whether each is ``blocked``; None if there are no URLs.

    Repeated URLs count once, and null URLs or labels not at all. Half of the
    URLs, dealt by hash, teach the shares of suffixes and folders, the other
    half how far to trust these: up to ``sample`` of them, the first by hash,
    train the trees.
    """
    labelled = labelled.select("url", "blocked").dropna().groupBy("url").agg(F.bool_or("blocked").alias("blocked"))
    labelled = saved(with_form(labelled.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})), "labelled_urls")
    average = labelled.agg(F.avg(F.col("blocked").cast("double"))).first()[0]
    if average is None:
        return None
    first_half = F.xxhash64("url", F.lit("half")) % 2 == 0
    model = Model(None, saved(blocked_shares(labelled.where(first_half), average), "blocked_shares"), average)
    chosen = labelled.where(~first_half).orderBy(F.xxhash64("url"), "url").limit(sample)
    if chosen.isEmpty():
        chosen = labelled
    chosen = model.with_features(chosen).select("features", F.col("blocked").cast("double").alias("label"))
    model.trees = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1).fit(saved(chosen, "training_urls"))
    return model


def ruled(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """(page_id, url, host, path, rule, ruled): what each URL consists of, the rule that fits, and the rule's verdict."""
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"))
    rows = rows.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    rows = rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdict = reduce(lambda found, rule: F.when(F.col("rule") == rule, F.lit(rules[rule])).otherwise(found), rules, F.lit(None).cast("string"))
    return rows.withColumn("ruled", verdict)


def judged(pages: DataFrame, rules: dict[str, str], model: Model | None) -> DataFrame:
    """Judge each row's ``url``: page_id, host, path, rule, verdict, and chance, the model's guess that it is to be blocked.

    The longest rule that fits decides. Elsewhere the model blocks where its
    guess is one half or more; without a model, all else is allowed. A null
    URL, and one without ``://``, has an empty host and path. Other columns
    are ignored.
    """
    rows, chance = ruled(pages, rules), F.lit(0.0)
    if model:
        rows = model.trees.transform(model.with_features(with_form(rows)))
        chance = F.get(vector_to_array("probability"), F.lit(1))
    guess = F.when(chance >= 0.5, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return rows.select("page_id", "host", "path", "rule", F.coalesce("ruled", guess).alias("verdict"), chance.alias("chance"))


def filter_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge each URL by ``rules`` (rule: verdict), and where none fits by what the URLs that they decide have taught.

    See :func:`judged` for the result.
    """
    return judged(pages, rules, learn(ruled(pages, rules).select("url", (F.col("ruled") == BLOCK).alias("blocked"))))
