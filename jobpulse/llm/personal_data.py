"""Finding and redacting personal data with boosted trees over candidate spans.

Addresses, card and phone numbers in their usual forms are found by fixed patterns
and always count. For the forms these miss, generators with high recall propose
further spans: runs of digits, near addresses, long mixed tokens. Boosted trees score
each proposal by its format and its context. They learn from the proposals of all documents:
equal descriptions are counted first and learned from once, with their count as weight.
A proposal is labelled as right if a fixed pattern or a known credential format
confirms it, if it is assigned to a credential's name, or if it is an address once [at] and
[dot] are undone. A threshold calibrated on proposals that were kept out of training, and
that no fixed pattern finds, selects what is added. Known credentials are always added.

Everything runs as DataFrame expressions: the trees become nested conditions, so a
document is read, scored and redacted in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.positions import match_places
from jobpulse.sources.tables import read_table

#: Precision that the threshold must reach on held-out proposals.
PRECISION = 0.98

TREES, DEPTH = 8, 3

#: Fixed patterns in the order in which their spans are reported.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: Generators of proposals, and the kind under which theirs are reported.
PROPOSALS = {
    "contact": r"(?<![\w.+-])[\w.+-]{1,64} ?(?:@|[(\[]at[)\]]) ?[\w-]{1,64}(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]{2,64}){0,4}",
    "number": r"(?<![\w.])[+(]?[0-9][0-9 ()./-]{5,40}[0-9](?!\w)",
    "secret": r"(?<![\w=/+-])(?:\w{2,20}[=:])?[A-Za-z0-9_/+-]{12,200}(?![\w=/+-])",
}

#: Credentials that are known by their form.
CREDENTIAL = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_\w{36,}|sk-[\w-]{20,}|(?i:password|passwd|pwd|secret|token|api_?key)[=:]\S{6,})$"

#: What a text with proposals has somewhere.
_HINT = r"[0-9@]|[(\[]at[)\]]|AKIA|gh[pousr]_|sk-|(?i:password|passwd|pwd|secret|token|api_?key)"

#: What stands before a value that is assigned to a credential's name.
_ASSIGNED = r"""(?i)(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)["']? *[=:] *["']?$"""

#: Words before a span that announce personal data.
_ANNOUNCED = r"(?i)(?:phone|tel|call|fax|mobile|mail|contact|card|visa|account|iban|ssn|passport|password|secret|token|key|login|user)\W{0,5}(?:\w{1,8}\W{1,3})?$"

_FEATURES = ("length", "digits", "digit_share", "upper", "lower", "marks", "groups", "longest_digits", "announced")


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _plain_address(x: Column) -> Column:
    """The address with [at] and [dot] undone."""
    return F.regexp_replace(F.regexp_replace(x, r" ?(?:@|[(\[]at[)\]]) ?", "@"), r" ?[(\[]dot[)\]] ?", ".")


def _in_range(part: Column) -> Column:
    return part.rlike(r"^0*(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$")


#: What a match of each fixed pattern must fulfil.
_CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda x: F.lit(True),
    "ip": lambda x: F.forall(F.split(x, r"\."), _in_range),
    "card": lambda x: F.length(_digits(x)).between(16, 19) & F.call_function("luhn_check", _digits(x)),
    "phone": lambda x: F.length(_digits(x)).between(8, 15),
}


def fixed_spans(text: Column, kind: str) -> Column:
    """Spans of one fixed pattern; a match that fails its check is dropped and not tried again."""
    needed = {"email": "@", "ip": ".", "phone": "+"}.get(kind)
    here = text.rlike("[0-9]") if needed is None else F.contains(text, F.lit(needed))
    found = F.filter(match_places(text, F.lit(PATTERNS[kind])), lambda x: _CHECKS[kind](x["match"]))
    return F.when(here, F.transform(found, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int>>"))


def proposals(text: Column) -> Column:
    """Spans of all generators with their features."""

    def described(kind: str) -> Callable[[Column], Column]:
        def features(x: Column) -> Column:
            match, size = x["match"], F.length(x["match"])
            count = lambda chars: F.length(F.regexp_replace(match, f"[^{chars}]", ""))
            before = F.substring(text, F.greatest(x["start"] - 23, F.lit(1)), F.least(x["start"], F.lit(24)))
            values = (size, count("0-9"), count("0-9") / size, count("A-Z"), count("a-z"), size - count("0-9A-Za-z"), F.size(F.split(match, "[^0-9A-Za-z]+")), F.array_max(F.transform(F.split(match, "[^0-9]+"), F.length)), before.rlike(_ANNOUNCED).cast("int"))
            known = match.rlike(CREDENTIAL) if kind == "secret" else F.lit(False)
            evident = {"secret": before.rlike(_ASSIGNED), "contact": _plain_address(match).rlike(f"^{PATTERNS['email']}$")}.get(kind, F.lit(False))
            return F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), known.alias("known"), evident.alias("evident"), *[v.cast("double").alias(n) for n, v in zip(_FEATURES, values, strict=True)])

        return features

    return F.concat(*[F.transform(match_places(text, F.lit(p)), described(kind)) for kind, p in PROPOSALS.items()])


def _overlaps(a: Column, spans: Column) -> Column:
    return F.exists(spans, lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"]))


def _with_spans(docs: DataFrame, text: str) -> DataFrame:
    """Adds ``fixed`` spans and, for texts that may hold any, ``proposed`` ones."""
    body = F.coalesce(F.col(text), F.lit(""))
    some = body.rlike(_HINT)
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    rows = docs.select("*", F.when(some, F.concat(*[fixed_spans(body, kind) for kind in PATTERNS])).otherwise(none).alias("fixed"))
    return rows.withColumn("proposed", F.when(some, proposals(body)))


def tree_score(node, span: Column) -> Column:
    """A fitted tree's prediction for a proposal, as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(span[_FEATURES[split.featureIndex()]] <= float(split.threshold()), tree_score(node.leftChild(), span)).otherwise(tree_score(node.rightChild(), span))


def train(docs: DataFrame, text: str) -> Callable[[Column], Column] | None:
    """A test of proposals, learned from all documents; None where they don't show both kinds of proposals or no threshold is precise enough."""
    rows = _with_spans(docs.select(F.col(text).alias("text")), "text")
    # An outer explode: for a plain one Spark first filters by the proposals' number, and so makes them twice.
    spans = rows.select("fixed", (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("held"), F.explode_outer("proposed").alias("span")).filter("span is not null")
    confirmed = F.col("found") | F.col("span.known") | F.col("span.evident")
    labelled = spans.select("held", "span", _overlaps(F.col("span"), F.col("fixed")).alias("found")).select("held", "found", confirmed.cast("double").alias("label"), *[F.col(f"span.{x}") for x in _FEATURES])
    counted = labelled.groupBy(*labelled.columns).agg(F.count("*").cast("double").alias("times"))
    table = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(counted).checkpoint()
    kinds = {r.label for r in table.filter("not held").select("label").distinct().collect()}
    if len(kinds) < 2:
        return None
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7, weightCol="times").fit(table.filter("not held"))
    trees = [(float(w), t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees, strict=True)]
    margin = lambda span: F.floor(100 * sum((F.lit(w) * tree_score(node, span) for w, node in trees), F.lit(0.0)))
    described = F.struct(*_FEATURES)
    bins = table.filter("held and not found").groupBy(margin(described).alias("margin")).agg(F.sum(F.col("label") * F.col("times")).alias("right"), F.sum("times").alias("n")).orderBy(F.desc("margin")).collect()
    least, right, n = None, 0.0, 0
    for row in bins:
        right, n = right + row.right, n + row.n
        if right >= PRECISION * n:
            least = row.margin
    return None if least is None else lambda span: margin(span) >= max(least, 0)


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with two more columns: ``fixed`` spans, and ``added`` ones that are known credentials or that the trees select.

    Spans are (kind, start, end) in characters, end exclusive. Added spans touch neither
    fixed ones nor each other. A NULL or empty text has none.
    """
    accepts = train(docs, text) or (lambda span: F.lit(False))
    rows = _with_spans(docs, text)
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    chosen = F.array_sort(F.transform(F.filter("proposed", lambda x: (accepts(x) | x["known"]) & ~_overlaps(x, F.col("fixed"))), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    apart = F.aggregate(chosen, none, lambda seen, x: F.when((F.size(seen) == 0) | (F.get(seen, F.size(seen) - 1)["end"] <= x["start"]), F.concat(seen, F.array(F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))))).otherwise(seen))
    return rows.withColumn("added", F.coalesce(apart, none)).drop("proposed")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns, with every span of personal data replaced by its kind in brackets. NULL stays NULL."""
    names = [F.col(f"`{c}`").alias(c) for c in docs.columns]
    rows = find(docs.select(F.struct(*names).alias("document"), F.col(f"`{text}`").alias("text")))
    spans = F.array_sort(F.transform(F.concat("fixed", "added"), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def replace(seen: Column, x: Column) -> Column:
        gap = F.substring(F.col("text"), seen["at"] + 1, F.greatest(x["start"] - seen["at"], F.lit(0)))
        mark = F.when(x["start"] >= seen["at"], F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(seen["at"], x["end"]).alias("at"), F.concat(seen["out"], gap, mark).alias("out"))

    clean = F.aggregate(spans, start, replace, lambda x: F.concat(x["out"], F.substring(F.col("text"), x["at"] + 1, F.length("text"))))
    changed = F.when(F.size(spans) > 0, clean).otherwise(F.col("text"))
    return rows.select(*[changed.alias(c) if c == text else F.col("document")[c].alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document."""
    rows = find(read_table(spark, base, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("fixed", lambda x: x["kind"] == kind)).cast("bigint")
    counts = [count(kind).alias(f"n_{kind}") for kind in PATTERNS]
    ranked = F.array_sort(F.transform("added", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))))
    return rows.select("doc_id", *counts, F.sha2(joined(F.col("fixed")), 256).alias("base_sha256"), joined(F.concat("fixed", ranked)).alias("spans"))
