"""Find personal data and secrets in texts with generated candidates and boosted trees.

Fixed patterns with a validity test (e-mail addresses, IPv4 addresses, card numbers,
international phone numbers) are always reported. Further generators propose spans with
high recall: phone numbers without a country prefix and key-like strings. A pattern match that failed
its test is never reported. Gradient-boosted trees score these from their form and the words before them,
and a threshold per kind, calibrated on held-out candidates, selects those to report.

The trees learn from the candidates whose label is known: matches of a fixed pattern are
labelled by its validity test, which no feature repeats, and key-like strings by an
assignment to a name such as "token" before them. The fitted trees become one SQL
expression, so texts are read once and scored inside the row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources.store import ensure_checkpoint_dir

# Reported kinds, in the order of the reported spans.
KINDS = ("email", "ip", "card", "phone", "secret")
CONTEXT_CHARS = 24
TREES, DEPTH, SEED = 12, 3, 7
MIN_PRECISION = 0.98

# Possessive repeats keep long texts linear. A match may start where the last one ended (\G)
# or at the first character of a run.
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
GENERATORS = {
    # generator: (kind, pattern)
    "email": ("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": ("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,}+"),
    "phone": ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
    "local_phone": ("phone", r"(?<![0-9A-Za-z+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])"),
    "key": ("secret", r"(?<![A-Za-z0-9_/+=-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_/+=-]{20,}+"),
}
BASE = ("email", "ip", "card", "phone")
_CANDIDATE = "struct<start:bigint,stop:bigint,match:string,before:string>"


def _matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern with code-point positions and the characters before them."""
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.zip_with(gaps, found, lambda g, m: F.struct(g.alias("gap"), m.alias("match"))), lambda x: x.match.isNotNull())

    def step(acc, x):
        start = acc.at + F.length(x.gap)
        stop = start + F.length(x.match)
        one = F.struct(
            start.cast("long").alias("start"),
            stop.cast("long").alias("stop"),
            x.match.alias("match"),
            F.right(x.gap, F.lit(CONTEXT_CHARS)).alias("before"),
        )
        return F.struct(stop.cast("long").alias("at"), F.concat(acc.spans, F.array(one)).cast(f"array<{_CANDIDATE}>").alias("spans"))

    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_CANDIDATE}>").alias("spans"))
    return F.aggregate(pairs, none, step, lambda acc: acc.spans)


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Checksum of a digit string: every second digit from the right counts double."""

    def weigh(total, i):
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), weigh) % 10 == 0


def is_valid(generator: str, match: Column) -> Column:
    """Validity test of a fixed pattern."""
    n = F.length(_digits(match))
    return {
        "email": F.lit(True),
        "ip": match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": n.between(16, 19) & F.when(n.between(16, 19), _luhn(_digits(match))).otherwise(False),
        "phone": n.between(8, 15),
    }[generator]


def _valid(generator: str):
    return lambda c: is_valid(generator, c.match)


def _features(kind: Column, c: Column) -> dict[str, Column]:
    """Form and context of a candidate as numbers."""
    match, before = c.match, F.lower(c.before)
    n = F.length(match)
    flag = lambda condition: F.when(condition, 1.0).otherwise(0.0)
    return {
        **{f"is_{k}": flag(kind == k) for k in KINDS},
        "length": n.cast("double"),
        "digit_share": F.length(_digits(match)) / n,
        "upper_share": F.length(F.regexp_replace(match, "[^A-Z]", "")) / n,
        "separators": F.length(F.regexp_replace(match, "[A-Za-z0-9]", "")).cast("double"),
        "distinct_share": F.size(F.array_distinct(F.split(match, ""))) / n,
        "after_contact_word": flag(before.rlike("(?:mail|phone|tel|call|fax|mobile|contact)[^a-z]*$")),
        "after_number_word": flag(before.rlike("(?:order|invoice|version|isbn|serial|item|no)[^a-z]*$")),
        "after_digit": flag(before.rlike("[0-9][^a-z0-9]*$")),
        "after_letter": flag(before.rlike("[a-z]$")),
    }


_ASSIGNED = r"""(?i)(?:token|secret|key|password|passwd|bearer)["']?\s*[:=]?\s*["']?$"""


def candidates(text: Column) -> dict[str, Column]:
    """Candidate spans of a text by generator. Texts without a digit or @ are not searched."""
    none = F.array().cast(f"array<{_CANDIDATE}>")
    return {
        name: F.when(text.contains("@") if name == "email" else text.rlike("[0-9]"), _matches(text, pattern)).otherwise(none)
        for name, (_, pattern) in GENERATORS.items()
    }


def _tree(node, features: list[Column]) -> Column:
    """A fitted regression tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(node.prediction())
    split = node.split()
    goes_left = features[split.featureIndex()] <= split.threshold()
    return F.when(goes_left, _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


def _labelled(found: DataFrame) -> DataFrame:
    """Features and label of every candidate whose label is known; ``held_out`` marks a third for calibration."""
    parts = []
    for name, (kind, _) in GENERATORS.items():
        if name == "local_phone":
            continue
        one = found.select(F.explode(name).alias("c"))
        label = is_valid(name, F.col("c.match")) if name in BASE else F.col("c.before").rlike(_ASSIGNED)
        named = _features(F.lit(kind), F.col("c"))
        parts.append(
            one.select(
                F.lit(kind).alias("kind"),
                label.cast("double").alias("label"),
                (F.pmod(F.xxhash64("c.match", "c.before"), F.lit(3)) == 0).alias("held_out"),
                *(v.alias(k) for k, v in named.items()),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def fit_selector(found: DataFrame):
    """Fit the trees and calibrate one threshold per kind.

    Returns ``accepts(kind, candidate) -> Column``, or None when the candidates carry one label only.
    A kind without held-out candidates has the threshold of all kinds together. A kind whose precision on held-out candidates
    never reaches MIN_PRECISION adds no spans.
    """
    names = list(_features(F.lit("email"), F.struct(F.lit("").alias("match"), F.lit("").alias("before"))))
    labelled = VectorAssembler(inputCols=names, outputCol="features").transform(_labelled(found)).select(
        "kind", "label", "held_out", "features"
    ).checkpoint()
    training = labelled.filter("not held_out")
    if training.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=SEED).fit(training)
    score = F.floor(vector_to_array("probability")[1] * 100)
    binned = model.transform(labelled.filter("held_out")).groupBy("kind", score.alias("score")).agg(F.sum("label").alias("hits"), F.count("*").alias("n"))
    rows = sorted(binned.collect(), key=lambda r: -r.score)
    thresholds = {}
    for kind in KINDS:
        hits = n = 0
        for row in [r for r in rows if r.kind == kind] or rows:
            hits, n = hits + row.hits, n + row.n
            if hits >= MIN_PRECISION * n:
                thresholds[kind] = row.score / 100
    trees = [(weight, tree._call_java("rootNode")) for weight, tree in zip(model.treeWeights, model.trees, strict=True)]

    def accepts(kind: str, c: Column) -> Column:
        if kind not in thresholds:
            return F.lit(False)
        values = list(_features(F.lit(kind), c).values())
        margin = reduce(Column.__add__, (F.lit(w) * _tree(root, values) for w, root in trees))
        return 1 / (1 + F.exp(-2 * margin)) >= thresholds[kind]

    return accepts


def _joined(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s.start, s.stop))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, the number of valid matches of each fixed pattern, the SHA-256 of their span list, and
    ``spans``: all selected spans as ``kind:start:stop`` in code points, ordered by kind and start. A
    missing or empty text has none; repeated rows return repeated rows. On a table with too few
    candidates to train on, the fixed patterns alone are reported.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", *(c.alias(name) for name, c in candidates(text).items())).checkpoint()
    accepts = fit_selector(found)

    base = found.select("*", *(F.filter(name, _valid(name)).alias(f"valid_{name}") for name in BASE))
    taken = F.concat(*(F.transform(f"valid_{name}", lambda s: F.struct(s.start, s.stop)) for name in BASE))

    def added(name: str, kind: str):
        def keep(c):
            return ~F.exists(F.col("taken"), lambda t: (t.start < c.stop) & (c.start < t.stop)) & accepts(kind, c)

        return F.filter(name, keep)

    extra = {kind: [] for kind in KINDS}
    for name, (kind, _) in GENERATORS.items() if accepts else ():
        if name not in BASE:
            extra[kind].append(added(name, kind))
    chosen = [
        F.array_sort(F.array_distinct(F.concat(*([F.col(f"valid_{kind}")] if kind in BASE else []), *extra[kind], F.array().cast(f"array<{_CANDIDATE}>"))))
        for kind in KINDS
    ]
    return base.withColumn("taken", taken).select(
        "doc_id",
        *(F.size(f"valid_{name}").cast("long").alias(f"n_{name}") for name in BASE),
        F.sha2(F.array_join(F.concat(*(_joined(name, F.col(f"valid_{name}")) for name in BASE)), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*(_joined(kind, spans) for kind, spans in zip(KINDS, chosen, strict=True))), ",").alias("spans"),
    )


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document of the ``documents`` table."""
    return find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
