"""Secret scanning: built-in expressions find candidates, a random forest removes false positives.

The fitted forest is compiled into column expressions, so scanning is one
projection over the text: no user function, no model object in the plan and no
shuffle, however many candidates one document has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.llm.tables import read_corpus, saved

# Whatever is assigned to a credential's name, and long runs of the characters that keys are made of.
ASSIGNED_VALUE = (
    r"(?<=[=:]\s{0,2}[\"']?)"
    r"(?<=(?i:passw(?:or)?d|pwd|passphrase|secret|token|api[_-]?key|access[_-]?key)[\"']?\s{0,2}[=:]\s{0,2}[\"']?)"
    r"[^\s\"']{4,}+"
)
# Nothing starts inside a word, so a word is looked at once and not from each of its letters.
CANDIDATE = rf"(?<![A-Za-z0-9+/_-])(?:{ASSIGNED_VALUE}|[A-Za-z0-9+/_-]{{16,}}+={{0,2}})"
# Keys that providers issue in a form of their own.
PROVIDER_KEY = (
    r"^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[opsu]_[A-Za-z0-9]{36}|^github_pat_|^glpat-|^xox[abprs]-|^AIza[A-Za-z0-9_-]{35}"
    r"|^[rs]k_live_|^sk-[A-Za-z0-9_-]{20}"
)
CONTEXT_CHARS = 48
CREDENTIAL_NAME = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|credential|auth|bearer)"
PLACEHOLDER = r"(?i)(example|sample|dummy|placeholder|changeme|your[_-]|x{6})"
# Frequent words and word parts of running text; what they cover is not random.
DICTIONARY = (
    r"(?i)(tion|ment|ing|the|and|ent|ion|her|for|tha|nth|int|ere|ter|est|ers|ati|hat|ate|all|eth|hes|ver|his|oft"
    r"|ith|fth|sth|oth|res|ont|que|les|des|eur|ous|aux|der|die|und|ein|sch|ich|cht|ung|gen|heit|keit|con|ado|est|ent)"
)
TRAINING_ROWS = 20_000
TREES = 15
DEPTH = 5
SECRET_FROM = 0.5
REDACTED = "[secret removed]"


def with_candidates(docs: DataFrame) -> DataFrame:
    """Cut every text at its candidates: ``row``, ``text``, ``gaps`` and ``raw``.

    ``raw`` has a struct for each candidate in order; ``before`` is all text since
    the previous candidate, so the parts add up to the whole text. The gaps are
    a column of their own, so a text is cut once and not once for each candidate.
    """
    text = F.col("text")
    cut = docs.select(
        F.struct("*").alias("row"),
        text,
        _path(docs).alias("path"),
        F.split(text, CANDIDATE).alias("gaps"),
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("values"),
    )
    raw = F.transform(
        "values",
        lambda value, i: F.struct(
            value.alias("value"),
            F.get("gaps", i).alias("before"),
            F.left(F.get("gaps", i + 1), F.lit(CONTEXT_CHARS)).alias("after"),
            F.col("path"),
        ),
    )
    return cut.select("row", "text", "gaps", raw.alias("raw"))


def features(found: Column) -> dict[str, Column]:
    """What the forest sees of a candidate; never null."""
    value = found["value"]
    length = F.length(value)
    near = F.right(found["before"], F.lit(CONTEXT_CHARS))
    measured = {
        "length": length,
        "digit_share": F.regexp_count(value, F.lit("[0-9]")) / length,
        "letter_digit_changes": F.regexp_count(value, F.lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")) / length,
        "case_changes": F.regexp_count(value, F.lit("[a-z](?=[A-Z])|[A-Z](?=[a-z])")) / length,
        "dictionary_share": 1 - F.length(F.regexp_replace(value, DICTIONARY, "")) / length,
        "credential_name_before": near.rlike(CREDENTIAL_NAME),
        "assigned": near.rlike(r"([=:]\s*[\"']?|(?i:bearer)\s+)$"),
        "placeholder_near": F.concat(near, value, found["after"]).rlike(PLACEHOLDER),
        "test_path": found["path"].rlike(r"(?i)(test|example|sample|mock|fixture)"),
    }
    return {name: F.coalesce(column.cast("double"), F.lit(0.0)) for name, column in measured.items()}


def presumed_label(found: Column) -> Column:
    """Label for findings that nobody reviewed: random-looking values assigned to a credential's name are secrets."""
    seen = features(found)
    return (
        (seen["credential_name_before"] > 0)
        & (seen["assigned"] > 0)
        & (seen["placeholder_near"] == 0)
        & (seen["digit_share"] > 0)
        & (seen["dictionary_share"] < 0.5)
    ).cast("double")


def fit_forest(labelled: DataFrame) -> RandomForestClassificationModel | None:
    """Fit the forest on ``finding`` (a candidate struct) and ``label`` (1 secret, 0 not); None without rows.

    At most ``TRAINING_ROWS`` findings of each label are used, drawn by the hash of their value.
    """
    columns = features(F.col("finding"))
    # The texts are read once; rows are drawn from the numbers found there.
    measured = saved(
        labelled.select("label", F.xxhash64("finding").alias("draw"), *[c.alias(name) for name, c in columns.items()]),
        "measured-findings",
    )
    harmless, secret = (measured.where(F.col("label") == y).orderBy("draw").limit(TRAINING_ROWS) for y in (0.0, 1.0))
    rows = saved(harmless.unionByName(secret).drop("draw"), "findings")
    if rows.isEmpty():
        return None
    vectors = VectorAssembler(inputCols=list(columns), outputCol="features").transform(rows)
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=17).fit(vectors)


def compiled(model: RandomForestClassificationModel | None) -> Callable[[Column], Column]:
    """Turn a forest into an expression over a struct of features: the share of trees that say secret."""
    if model is None:
        return lambda seen: F.lit(0.0)
    model_features = list(features(F.col("finding")))
    roots = [tree._java_obj.rootNode() for tree in model.trees]

    def vote(seen: Column) -> Column:
        columns = [seen[name] for name in model_features]

        def walk(node) -> Column:
            if node.subtreeDepth() == 0:
                return F.lit(float(node.prediction()))
            split = node.split()
            goes_left = columns[split.featureIndex()] <= F.lit(float(split.threshold()))
            return F.when(goes_left, walk(node.leftChild())).otherwise(walk(node.rightChild()))

        return sum((walk(root) for root in roots), F.lit(0.0)) / len(roots)

    return vote


def _path(docs: DataFrame) -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit("")) if "source" in docs.columns else F.lit("")


def presumed_findings(docs: DataFrame) -> DataFrame:
    """Candidates of ``docs`` with their presumed labels, to train on when no reviewed findings exist."""
    # An inner explode would test the array for emptiness first, and cut every text twice for it.
    found = with_candidates(docs).select(F.explode_outer("raw").alias("finding")).where("finding IS NOT NULL")
    return found.withColumn("label", presumed_label(F.col("finding")))


def scan_secrets(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Find the secrets of every text.

    Returns ``row`` (a struct of all input columns, so no name can clash),
    ``findings`` (every candidate in order: ``value``, ``before``, ``after``,
    ``path``, ``score``) and ``redacted``, the text with each secret replaced. A
    candidate is a secret when half of the trees or more say so. Keys in a provider's
    own form need no forest: they are secrets unless they stand as an example. Null
    and empty texts have no findings and stay as they are; without labelled findings
    only provider keys are called secrets.
    """
    vote = compiled(fit_forest(labelled))

    def score(found: Column, seen: Column) -> Column:
        issued = found["value"].rlike(PROVIDER_KEY) & (seen["placeholder_near"] == 0)
        return F.when(issued, F.lit(1.0)).otherwise(vote(seen))

    # Features are computed once for each candidate, then read by every tree.
    seen = F.transform(
        "raw",
        lambda found: F.struct(
            found.alias("found"), F.struct(*[c.alias(name) for name, c in features(found).items()]).alias("seen")
        ),
    )
    scored = with_candidates(docs).select(
        "row",
        "text",
        "gaps",
        F.transform(seen, lambda both: both["found"].withField("score", score(both["found"], both["seen"]))).alias("findings"),
    )
    rebuilt = F.aggregate(
        "findings",
        F.lit(""),
        lambda done, found: F.concat(
            done, found["before"], F.when(found["score"] >= SECRET_FROM, REDACTED).otherwise(found["value"])
        ),
    )
    some = F.exists("findings", lambda found: found["score"] >= SECRET_FROM)
    rest = F.element_at("gaps", -1)
    return scored.select(
        "row", "findings", F.when(some, F.concat(rebuilt, rest)).otherwise(F.col("text")).alias("redacted")
    )


def secrets_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate in the documents of ``folder``, judged: where it stands and how likely it is a secret."""
    docs = read_corpus(spark, folder, "documents")
    found = scan_secrets(docs, presumed_findings(docs))
    each = found.select("row.doc_id", F.posexplode_outer("findings").alias("finding_no", "finding"))
    return each.where("finding IS NOT NULL").select(
        "doc_id",
        "finding_no",
        F.length("finding.value").alias("length"),
        F.sha2("finding.value", 256).alias("value_sha256"),
        "finding.score",
        (F.col("finding.score") >= SECRET_FROM).alias("is_secret"),
    )
