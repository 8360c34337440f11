"""Secret scan: random-looking strings and values of credentials, sifted by a random forest.

A candidate is what is assigned to a name such as ``password`` or ``API_KEY``, of any length, or
an unbroken run of 16 or more letters, digits and ``_+/-`` with a digit in it. A name ends at its
``=``, so the value alone is the candidate. Most long runs are harmless: numbers, identifiers, file
names. A forest trained on labelled findings looks
at the candidate's length, its changes between letters and digits, how much of it known words
cover, whether it is part of a path, and the words around it. It learns from labelled examples in
``findings.json`` and from the corpus's own clear cases. Clear cases do not need it: keys of a known
form, such as PEM private keys, and values of credentials are secrets, digests and revisions are not.

The trained trees become one Spark expression over each document's list of candidates, so a scan
is a single pass over the texts without joins or shuffles.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from importlib.resources import files

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.tables import documents, saved

#: At most so many labelled findings are used for training, taken by a hash of their content.
MAX_LABELLED = 20_000
#: Words that name what follows as a credential.
KEY_WORDS = "token|secret|passw(?:or)?d|passphrase|pwd|api[_-]?key|access[_-]?key|private[_-]?key|credential|bearer|auth"
#: A key word with what may still belong to the name, as in SECRET_KEY_BASE or password2.
KEY_NAME = f"(?:{KEY_WORDS})" + 2 * "(?:[_-]?(?:key|id|value|base|prod|dev|[0-9]{1,3}))?"
_ASSIGNED = r"(?:\\?[\"'])?[ \t]{0,4}(?:[:=]{1,2}>?|>)[ \t]{0,4}"
_VALUE_CHARS = r"\s\"'`&<>\\"
#: A value after a key name: up to the closing quote, or without quotes up to a blank or &, less closing punctuation.
NAMED_VALUE = (
    rf"(?<=[:=>\"' \t])(?<=[:=>][ \t]{{0,4}}\\?[\"']?)(?:"
    rf"(?<=(?i:{KEY_NAME}){_ASSIGNED}\\?\")[^\"\r\n]{{1,200}}?(?=\\?\")"
    rf"|(?<=(?i:{KEY_NAME}){_ASSIGNED}\\?')[^'\r\n]{{1,200}}?(?=\\?')"
    rf"|(?<=(?i:{KEY_NAME}){_ASSIGNED})(?![=:$({{\[])[^{_VALUE_CHARS}]*[^{_VALUE_CHARS},;:.()\[\]{{}}])"
)
#: A long run; one or two = at its end are padding unless a value follows them.
LONG_RUN = r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+(?:={1,2}(?![=\w+/$-]|[\"'][\w+/$-])|(?!=))"
_BREAK = r"(?:\s|\\[nr])"
#: A PEM private key with its body, to its end line or as far as lines of base64 go.
PEM_KEY = (
    rf"-----BEGIN (?:[A-Z0-9]+ ){{0,3}}PRIVATE KEY(?: BLOCK)?-----(?:{_BREAK}*[A-Z][\w-]+: [^\r\n\\]*){{0,8}}"
    rf"(?={_BREAK}*[A-Za-z0-9+/=]{{16}})(?:[^-]*+-----END [A-Z0-9 ]+-----|(?:{_BREAK}*[A-Za-z0-9+/=]{{16,}}+){{1,400}})"
)
#: Keys that their first characters give away.
PREFIXED_KEY = (
    r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])|gh[opsru]_[A-Za-z0-9]{36,}|github_pat_\w{22,}|glpat-[\w-]{20,}|xox[abeoprs]-[\w-]{10,}"
    r"|[rs]k_(?:live|test)_\w{16,}|sk-(?=[\w-]*[0-9])[\w-]{20,}|AIza[\w-]{35}|npm_[A-Za-z0-9]{36}|SG\.[\w-]{16,}\.[\w-]{16,}|eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]*)"
)
KNOWN_KEY = f"{PEM_KEY}|{PREFIXED_KEY}"
CANDIDATE = f"{KNOWN_KEY}|{NAMED_VALUE}|{LONG_RUN}"
#: Words before digests and revisions, which look as random as keys.
DIGEST_WORDS = "sha-?[0-9]{0,3}|md5(?:sum)?|checksum|digest|fingerprint|hash|integrity|etag|commit|revision|merge|checkout|parent|tree|blob|build|trace|uuid|guid"
#: Words that stand near credentials in lists and in prose.
NEAR_WORDS = f"{KEY_WORDS}|keys?|log ?in|logs? in|sign(?:s|ing|ature)?|admin|rotate|webhook|hooks"
#: Numbers, dates and times.
NUMBER = "^[0-9][0-9TZ_+/-]*$"
#: What code has in place of a value.
NO_VALUE = "(?i)^(?:none|null|nil|true|false|undefined|str|string|required|optional)$"
#: Words that are common in identifiers, file names and placeholders.
KNOWN_WORDS = "example|sample|test|dummy|placeholder|your|file|image|index|user|name|page|item|version|data|http|www|com|org|net|html|json|the|and|for|with"
#: What replaces a secret in a text.
REDACTED = "[REDACTED]"
AROUND = 48

FEATURES: dict[str, Callable[[Column], Column]] = {
    "length": lambda c: F.length(c["text"]),
    "transitions": lambda c: F.regexp_count(c["text"], F.lit("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])")) / F.length(c["text"]),
    "digits": lambda c: F.regexp_count(c["text"], F.lit("[0-9]")) / F.length(c["text"]),
    "joints": lambda c: F.regexp_count(c["text"], F.lit("[-_]")) / F.length(c["text"]),
    "known_words": lambda c: 1 - F.length(F.regexp_replace(c["text"], f"(?i){KNOWN_WORDS}", "")) / F.length(c["text"]),
    "path": lambda c: F.regexp_count(c["text"], F.lit("/")) + F.regexp_count(F.concat(F.right(c["before"], F.lit(2)), F.left(c["after"], F.lit(2))), F.lit("[/.:@?&]")),
    "key_word_before": lambda c: c["before"].rlike(f"(?i){KEY_NAME}\\W*$").cast("int"),
    "key_word_near": lambda c: F.concat_ws(" ", c["before"], c["after"]).rlike(f"(?i)(?<![a-z])(?:{NEAR_WORDS})(?![a-z])").cast("int"),
    "assigned": lambda c: c["before"].rlike("[=:]\\s*[\"']?$").cast("int"),
    "digest_word_before": lambda c: c["before"].rlike(f"(?i)\\b(?:{DIGEST_WORDS})\\W*$").cast("int"),
    "no_value": lambda c: (c["text"].rlike(NO_VALUE) | c["after"].rlike("^[(\\[]")).cast("int"),
    "quoted": lambda c: (c["before"].rlike("[\"']$") & c["after"].rlike("^[\"']")).cast("int"),
}

Forest = Callable[[Column], Column]


def candidates(text: Column) -> Column:
    """The candidates of a text in order, each with what stands before and after it; null if there are none."""
    between = F.split(text, CANDIDATE, -1)
    found = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    around = F.transform(
        found,
        lambda c, i: F.struct(c.alias("text"), F.right(between[i], F.lit(AROUND)).alias("before"), F.left(between[i + 1], F.lit(AROUND)).alias("after")),
    )
    return F.when(text.rlike(CANDIDATE), around)


def is_known_key(finding: Column) -> Column:
    return finding["text"].rlike(f"^(?:{KNOWN_KEY})")


def weak_labels(finding: Column) -> Column:
    """Label a finding where there is evidence of its kind: 1 secret, 0 harmless, else null.

    Keys of a known form and values assigned to a credential's name are secrets. Numbers, dates,
    file names, digests and placeholders are harmless. A random string that just stands there is
    neither: what the others look like decides about it.
    """
    named = (FEATURES["key_word_before"](finding) == 1) & (FEATURES["assigned"](finding) == 1)
    file_name = finding["after"].rlike(r"^\.[A-Za-z][A-Za-z0-9]{1,4}\b")
    harmless = finding["text"].rlike(NUMBER) | file_name | (FEATURES["digest_word_before"](finding) == 1) | (FEATURES["known_words"](finding) > 0.5)
    return F.when(is_known_key(finding), 1).when(named & (FEATURES["no_value"](finding) == 1), 0).when(named, 1).when(harmless, 0)


def clear_verdict(finding: Column) -> Column:
    """1 for known keys and values assigned to a credential's name, 0 for digests and revisions that are named so, else null."""
    named = (FEATURES["key_word_before"](finding) == 1) & (FEATURES["assigned"](finding) == 1) & (FEATURES["no_value"](finding) == 0)
    return F.when(is_known_key(finding) | named, 1).when(FEATURES["digest_word_before"](finding) == 1, 0)


#: What stands for a new random string in the labelled examples. ``seed`` is a text of 64 hexadecimal digits.
FILLINGS: dict[str, Callable[[Column], Column]] = {
    "hex32": lambda seed: F.left(seed, F.lit(32)),
    "hex40": lambda seed: F.left(seed, F.lit(40)),
    "hex64": lambda seed: seed,
    "uuid": lambda seed: F.regexp_replace(F.left(seed, F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"),
    "base64": lambda seed: F.base64(F.unhex(seed)),
    "mixed": lambda seed: F.concat(F.lit("k7"), F.left(F.regexp_replace(F.base64(F.unhex(seed)), "[+/=]", ""), F.lit(26))),
    "digits": lambda seed: F.left(F.translate(seed, "abcdef", "123456"), F.lit(16)),
}


def example_findings(spark: SparkSession, copies: range = range(40)) -> DataFrame:
    """The labelled examples, each with new random strings for every copy. Columns finding and label.

    Clear cases are left out: the forest is not asked about them.
    """
    known = json.loads(files("stratum.llm").joinpath("findings.json").read_text("utf-8"))
    forms = F.array(*[F.struct(F.lit(text).alias("text"), F.lit(label).alias("label")) for label, kind in enumerate(("harmless", "secret")) for text in known[kind]])
    rows = spark.range(copies.start, copies.stop).select("id", F.posexplode(forms).alias("form", "e")).select("id", "form", "e.*")
    text = F.col("text")
    for name, filling in FILLINGS.items():
        text = F.replace(text, F.lit(f"{{{name}}}"), filling(F.sha2(F.concat_ws(" ", F.lit(name), "id", "form"), 256)))
    return rows.select(F.explode(candidates(text)).alias("finding"), "label").where(clear_verdict(F.col("finding")).isNull())


def train(findings: DataFrame, max_labelled: int = MAX_LABELLED, trees: int = 15, depth: int = 6) -> Forest:
    """Train on ``findings`` (finding: struct of text, before, after; label: 1 secret, 0 harmless, else ignored).

    The labelled examples are added, and weigh as much as all of ``findings``: a corpus in which
    one kind of string prevails does not decide about the others. Gives a function from a
    finding to the mean share of secrets in its leaves.
    """
    labelled = findings.where("label is not null").select("finding", F.col("label").cast("double").alias("label"))
    sample = labelled.orderBy(F.xxhash64("finding"), "finding", "label").limit(max_labelled).withColumn("example", F.lit(False))
    examples = example_findings(findings.sparkSession).withColumn("example", F.lit(True))
    values = F.array(*[f(F.col("finding")).cast("double") for f in FEATURES.values()])
    sample = saved(sample.unionByName(examples).select("label", "example", values.alias("values")), "labelled-findings")
    count = dict(sample.groupBy("example").count().collect())
    weight = F.when(F.col("example"), max(1.0, count.get(False, 0) / count[True])).otherwise(1.0)
    learner = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", numTrees=trees, maxDepth=depth, seed=7)
    return _as_expression(learner.fit(sample.select("label", weight.alias("weight"), array_to_vector("values").alias("features"))))


def _as_expression(model: RandomForestClassificationModel) -> Forest:
    names = list(FEATURES)

    def node(n, values: Column) -> Column:
        if n.subtreeDepth() == 0:
            stats = list(n.impurityStats().stats())
            return F.lit(stats[1] / sum(stats))
        feature, threshold = names[n.split().featureIndex()], n.split().threshold()
        return F.when(values[feature] <= threshold, node(n.leftChild(), values)).otherwise(node(n.rightChild(), values))

    roots = [tree._java_obj.rootNode() for tree in model.trees]

    def forest(finding: Column) -> Column:
        values = F.array(F.struct(*[f(finding).cast("double").alias(name) for name, f in FEATURES.items()]))
        return F.transform(values, lambda v: sum((node(r, v) for r in roots), F.lit(0.0)) / len(roots))[0]

    return forest


def labelled_findings(docs: DataFrame) -> DataFrame:
    """All candidates of ``docs`` with a weak label, as input for ``train``.

    Labelled long runs come a second time without what stands around them. The label then depends
    on their make-up alone, which is all there is to see of a key in a list or in prose.
    """
    found = docs.select(F.explode(candidates(F.col("text"))).alias("finding")).withColumn("label", weak_labels(F.col("finding")))
    alone = F.struct(F.col("finding.text").alias("text"), F.lit("").alias("before"), F.lit("").alias("after"))
    has_make_up = F.col("label").isNotNull() & F.col("finding.text").rlike(f"^{LONG_RUN}$") & (FEATURES["digest_word_before"](F.col("finding")) == 0)
    both = F.when(has_make_up, F.array("finding", alone)).otherwise(F.array("finding"))
    return found.select(F.explode(both).alias("finding"), "label")


def scan(docs: DataFrame, forest: Forest, least: float = 0.5) -> DataFrame:
    """Add ``findings`` to ``docs``: the candidates of the text in order, each with chance and is_secret.

    An existing column of that name is replaced. It is null for null texts and for texts without candidates.
    """
    judged = F.transform(F.col("_candidates"), lambda c: c.withField("chance", F.coalesce(clear_verdict(c).cast("double"), forest(c))))
    judged = F.transform(judged, lambda c: c.withField("is_secret", c["chance"] >= least))
    return docs.withColumn("_candidates", candidates(F.col("text"))).withColumn("findings", judged).drop("_candidates")


def redact(docs: DataFrame, forest: Forest) -> DataFrame:
    """Replace the secrets in ``text``; all rows and other columns stay as they are."""
    between = F.split("text", CANDIDATE, -1)
    shown = F.transform("_findings", lambda c: F.when(c["is_secret"], F.lit(REDACTED)).otherwise(c["text"]))
    parts = F.zip_with(between, shown, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    has_secret = F.exists("_findings", lambda c: c["is_secret"])
    scanned = scan(docs.select("text", F.struct(*docs.columns).alias("_row")), forest).withColumnRenamed("findings", "_findings")
    cleaned = scanned.withColumn("text", F.when(has_secret, F.array_join(parts, "")).otherwise(F.col("text")))
    return cleaned.select(*[F.col("text") if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate in every document, with its place among the document's candidates and its verdict."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = scan(docs, train(labelled_findings(docs))).select("doc_id", F.posexplode("findings").alias("position", "finding"))
    return found.select("doc_id", "position", F.col("finding.text").alias("candidate"), F.col("finding.chance").alias("chance"), F.col("finding.is_secret").alias("is_secret"))
