"""Find credentials in documents and leave out what only looks like one.

Candidates are long runs of letters and digits, and whatever is assigned to a
credential's name.  Many are harmless: card and order numbers, dates, identifiers,
placeholders.  A random forest tells them apart by their length, how
often the kind of character changes, how much of them is dictionary words, where the
document comes from and what stands next to them.  It learns from labelled findings;
``label_known_forms`` labels those whose form leaves no doubt.  The fitted trees become
one SQL expression, so documents are scanned in one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.mllib_trees import ensemble_from_saved
from postlens.operators.ranking import materialise
from postlens.operators.trees import tree_sql
from postlens.session import new_output_dir

CREDENTIAL_NAME = r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|api[_ -]?key|credentials?|auth|bearer)"
# A credential's name and the sign that gives it a value, as in code, settings, JSON and prose.
ASSIGNMENT = CREDENTIAL_NAME + r"[\"'\]]{0,2}[ \t]*+(?:={1,3}>?|:=?)[ \t]*+"
# The assigned value: all between quotes, or else up to a space, a quote, closing punctuation or the next assignment.
ASSIGNED = (
    rf"(?=[PpSsTtAaCcBb]){ASSIGNMENT}(?:"
    r"\"(?!\")[^\"\\\r\n]*+(?:\\.[^\"\\\r\n]*+)*+(?=\")|'(?!')[^'\\\r\n]*+(?:\\.[^'\\\r\n]*+)*+(?=')|"
    rf"(?![=:>]|{ASSIGNMENT})(?:(?![&,;]\w{{1,64}}[=:])(?![.,;:()\[\]{{}}<>]{{1,8}}(?:[\s\"']|$))[^\s\"'])++)"
)
# Or a run of at least 12 letters, digits and joining signs that holds a digit and is not itself the name of a value.
CANDIDATE = (ASSIGNED + r"|(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+"
             rf"(?!(?<={CREDENTIAL_NAME})[\"'\]]{{0,2}}[ \t]*+[=:])")
# What a match holds before the value itself.
LEAD = rf"^{ASSIGNMENT}[\"']?"
CONTEXT_CHARS = 32
# Words that identifiers and samples are made of, rather than keys.
DICTIONARY = ["access", "account", "admin", "article", "client", "data", "date", "default", "demo", "doc", "example",
              "file", "hash", "http", "id", "image", "index", "item", "key", "name", "node", "number", "order",
              "page", "part", "pass", "password", "path", "public", "sample", "secret", "server", "session", "table",
              "test", "the", "time", "token", "user", "version", "word"]
CREDENTIAL_WORD = rf"{CREDENTIAL_NAME}\W{{0,5}}$|{ASSIGNMENT}[\"']?$"
# What stands for a value: words of a type or of nothing, masks, and references to variables and settings.
PLACEHOLDER = (r"(?i)^(null|none|nil|true|false|undefined|str(ing)?|bytes|required|optional|[*.x_-]+|<.*>?|[$%{].*|"
               r"(os|process|self|this|config|settings|env|args|request)\..*|(get)?env\b.*|\w+\(.*)$")
# Key forms that issuers have published: cloud access keys, code hosts' tokens, chat tokens, payment keys.
ISSUED_FORM = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|[sr]k_live_[A-Za-z0-9]{16,})$"
FEATURES = ["length", "transitions", "digits", "capitals", "dictionary", "sample_path", "credential_before", "assigned", "quoted",
            "placeholder"]


def _share(part: Column, value: Column) -> Column:
    return F.length(part) / F.length(value)


def features_of(value: Column, before: Column, after: Column, path: Column) -> list[Column]:
    """The columns ``FEATURES`` of a candidate, from its characters, its neighbours and its document's path."""
    kinds = F.regexp_extract_all(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"), F.lit(0))
    columns = [
        F.length(value), (F.size(kinds) - 1) / F.length(value),
        _share(F.regexp_replace(value, "[^0-9]", ""), value), _share(F.regexp_replace(value, "[^A-Z]", ""), value),
        1 - _share(F.regexp_replace(value, f"(?i)({'|'.join(DICTIONARY)})", ""), value),
        F.coalesce(path.rlike("(?i)(test|example|sample|fixture|demo|docs?)([/._-]|$)"), F.lit(False)),
        before.rlike(CREDENTIAL_WORD), before.rlike(r"[=:]>?\s*[\"']?$"), before.rlike("[\"']$") & after.rlike("^[\"']"),
        value.rlike(PLACEHOLDER),
    ]
    return [c.cast("double").alias(name) for c, name in zip(columns, FEATURES)]


def _lead(match: Column, value: Column) -> Column:
    return F.substring(match, F.lit(1), F.length(match) - F.length(value))


def candidates(text: Column, path: Column) -> Column:
    """All candidates of a text in order, as an array of structs: value, before, after and the features."""
    matches = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    between = F.split(text, CANDIDATE, -1)

    def describe(match, i):
        value = F.regexp_replace(match, LEAD, "")
        lead = F.regexp_replace(_lead(match, value), r"[ \t]+", " ")  # aligned settings have many
        before = F.substring(F.concat(F.element_at(between, i + 1), lead), -CONTEXT_CHARS, CONTEXT_CHARS)
        after = F.substring(F.element_at(between, i + 2), 1, CONTEXT_CHARS)
        return F.struct(value.alias("value"), before.alias("before"), after.alias("after"), *features_of(value, before, after, path))

    return F.when(text.rlike(CANDIDATE), F.transform(matches, describe))


def label_known_forms(findings: DataFrame) -> DataFrame:
    """Add ``label`` where the form decides: 1 for issued key forms and values assigned to a
    credential's name, 0 for plain numbers, dates, dictionary words, placeholders and single
    words without quotes; rows in doubt are left out."""
    named = F.col("credential_before") + F.col("assigned") == 2
    telling = (F.col("digits") > 0) & (F.col("digits") < 1) | (F.col("quoted") == 1)
    empty = (F.col("dictionary") > 0.6) | (F.col("placeholder") == 1)
    secret = F.col("issued") | named & telling & ~empty
    return findings.withColumn("label", F.when(secret, 1.0).when(empty | F.col("plain"), 0.0)).where("label is not null")


def find_candidates(docs: DataFrame, text: str = "text", path: str = "source") -> DataFrame:
    """One row for each candidate of each text, as a written table.

    It holds the features, whether the value has an ``issued`` key's form or is ``plain``
    (only digits or only letters), and a hash of it, but never the value: it may be a secret.
    """
    found = docs.select(F.explode(candidates(F.col(text), F.col(path))).alias("f"))
    value = F.col("f.value")
    return materialise(found.select(*(F.col(f"f.{name}") for name in FEATURES), value.rlike(ISSUED_FORM).alias("issued"),
                                    value.rlike(r"^([0-9_+/-]+|[A-Za-z]+)$").alias("plain"),
                                    F.xxhash64(value, "f.before").alias("hash")), "findings")


def train_secret_forest(labelled: DataFrame, max_findings: int = 20_000, trees: int = 20, depth: int = 5) -> str:
    """Fit the forest to at most about ``max_findings`` labelled findings of each label, picked by a hash.

    Returns SQL for a finding ``f``'s probability of being a secret.  If only one
    label occurs, every finding gets that label's probability, and 0 without any.
    """
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return f"{float(max(sizes, default=0.0))}D"
    share = F.when(F.col("label") == 1, max_findings / sizes[1.0]).otherwise(max_findings / sizes[0.0])
    sample = labelled.where(F.pmod("hash", F.lit(1_000_000)) < share * 1_000_000)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample).select("label", "features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=42, subsamplingRate=0.8).fit(rows)
    spark = labelled.sparkSession
    saved = new_output_dir(spark, "secret-forest")
    PipelineModel([forest]).save(saved)
    ensemble = ensemble_from_saved(spark, saved, forest, FEATURES)
    return " + ".join(f"({tree_sql(t, lambda name: f'f`.`{name}')})" for t in ensemble.trees)


def find_secrets(docs: DataFrame, forest: str, threshold: float = 0.5, text: str = "text", path: str = "source",
                 into: str = "findings") -> DataFrame:
    """Add the array ``into`` of all candidates, each with its ``probability`` and whether it is a ``secret``.

    Texts without candidates, and null texts, have null.  Rows and other columns stay;
    an existing column named ``into`` is replaced.
    """
    docs = docs.withColumn(into, candidates(F.col(text), F.col(path)))
    judged = F.expr(f"transform(`{into}`, f -> struct(f.value, f.before, f.after, {forest} AS probability))")
    return docs.withColumn(into, F.transform(judged, lambda f: f.withField("secret", f["probability"] >= threshold)))


def redact(text: Column, findings: Column, mask: str = "[secret]") -> Column:
    """``text`` with each secret replaced by ``mask``; other findings stay."""
    between = F.split(text, CANDIDATE, -1)
    matches = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    shown = F.zip_with(matches, findings, lambda m, f: F.when(f["secret"], F.concat(_lead(m, f["value"]), F.lit(mask))).otherwise(m))
    pieces = F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get(shown, i), F.lit(""))))
    return F.when(F.exists(findings, lambda f: f["secret"]), F.array_join(pieces, "")).otherwise(text)
