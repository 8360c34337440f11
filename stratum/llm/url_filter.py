"""URL filter: host rules, and a character language model for URLs that no rule covers.

Two variable-order Markov models learn which characters follow which in accepted and in rejected
URLs. Each order leans on the next shorter one by how many different characters it has seen
(Witten-Bell smoothing). A URL's score is the mean log-likelihood difference of its characters;
it is blocked above a cut that nearly all held-back accepted URLs stay below. The model reads all
that follows ://, with query and fragment; rules look at host and path.

Everything is joins and sums of Spark. The characters of a URL are counted once per distinct
address, and model tables have one row per distinct character sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.tables import saved
from stratum.session import read_table

#: So many preceding characters are looked at.
ORDER = 4
#: The share of held-back accepted URLs that must stay below the cut.
ACCEPTED_SHARE = 0.999
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host and path prefix with their verdicts. The longest rule that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: URLs whose host has one of these words are the examples of rejected URLs.
REJECTED_WORDS = ("adult", "bets", "casino", "pills", "porn", "spam", "viagra", "warez")


def host(url: Column) -> Column:
    """What follows the first ://, with A-Z in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def after_host(url: Column) -> Column:
    """Path, query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit(""))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits the columns host and path, else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(slash + rest)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def _sequences(address: Column) -> Column:
    """Each character of an address with the ORDER characters before it; digits count as one character."""
    text = F.concat(F.lit("\x02" * ORDER), F.translate(F.lower(address), "123456789", "000000000"), F.lit("\x03"))
    return F.transform(F.sequence(F.lit(1), F.length(text) - ORDER), lambda i: F.substring(text, i, F.lit(ORDER + 1)))


def train(examples: DataFrame) -> DataFrame:
    """Per character sequence, the log-likelihood of its last character if rejected, less that if accepted.

    examples: distinct address, accepted and rejected (how often it counts as which). Addresses
    that count as neither are worth passing too: their sequences then have a row of their own.
    """
    counts = examples.select(F.explode(_sequences(F.col("address"))).alias("seq"), "accepted", "rejected")
    counts = saved(counts.groupBy("seq").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")), "url-sequences")
    lower = None
    for order in range(ORDER + 1):
        seen = counts.groupBy(F.expr(f"right(seq, {order + 1})").alias("seq")).agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        seen = seen.withColumn("context", F.substring("seq", 1, order))
        within = Window.partitionBy("context")
        if lower is None:
            seen = seen.withColumns({f"{kind}_below": F.lit(1 / 256) for kind in ("accepted", "rejected")})
        else:
            seen = seen.withColumn("shorter", F.expr(f"right(seq, {order})")).join(lower, "shorter")
        chance = {}
        for kind in ("accepted", "rejected"):
            total, different = F.sum(kind).over(within), F.count_if(F.col(kind) > 0).over(within)
            chance[f"{kind}_chance"] = F.when(total > 0, (F.col(kind) + different * F.col(f"{kind}_below")) / (total + different)).otherwise(F.col(f"{kind}_below"))
        level = seen.withColumns(chance)
        lower = level.select(F.col("seq").alias("shorter"), F.col("accepted_chance").alias("accepted_below"), F.col("rejected_chance").alias("rejected_below"))
    return level.select("seq", (F.log("rejected_chance") - F.log("accepted_chance")).alias("difference"))


def score(addresses: DataFrame, model: DataFrame) -> DataFrame:
    """The mean difference over the characters of each distinct address."""
    seqs = addresses.select("address", F.explode(_sequences(F.col("address"))).alias("seq"))
    return seqs.join(model, "seq").groupBy("address").agg(F.avg("difference").alias("score"))


def judge(pages: DataFrame, rules: dict[str, str] = RULES, rejected_words: tuple[str, ...] = REJECTED_WORDS) -> DataFrame:
    """Add host, path, rule, score and verdict (allow or block) to ``pages`` with a column url.

    Columns of these names are replaced. The score is null where a rule decides. A null URL, or
    one without ://, has an empty host and path and is allowed. Equal URLs get equal verdicts.
    Without examples of rejected URLs the model blocks nothing.
    """
    pages = pages.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))}).withColumn("rule", matching_rule(rules))
    address = F.concat("host", after_host(F.col("url")))
    rejected = F.col("host").rlike("|".join(rejected_words))
    held = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    known = pages.select(address.alias("address"), "rule", rejected.alias("is_rejected")).groupBy("address", "is_rejected")
    known = saved(known.agg(F.count("*").alias("n"), F.count_if(F.col("rule").isNull()).alias("open")), "url-addresses")
    examples = known.select("address", F.when(~held & ~F.col("is_rejected"), F.col("n")).otherwise(0).alias("accepted"), F.when(~held & F.col("is_rejected"), F.col("n")).otherwise(0).alias("rejected"))
    scores = saved(known.join(score(known.where((F.col("open") > 0) | held), train(examples)), "address"), "url-scores")
    cut = scores.where(held & ~F.col("is_rejected")).agg(F.percentile_approx("score", F.lit(ACCEPTED_SHARE), F.lit(10_000))).first()[0]
    open_scores = scores.where("open > 0").select(F.col("address").alias("_address"), F.col("score").alias("_score"))
    joined = pages.withColumn("_open", F.when(F.col("rule").isNull(), address)).join(open_scores, F.col("_open") == F.col("_address"), "left")
    by_model = F.when(F.col("_score") > max(0.0, cut or 0.0), "block").otherwise("allow")
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    return joined.withColumns({"score": F.col("_score"), "verdict": F.coalesce(by_rule, by_model)}).drop("_open", "_address", "_score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge(read_table(spark, data_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "score")
