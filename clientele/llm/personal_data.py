"""Personal data in texts: fixed formats, and further spans chosen by boosted trees.

Four formats (e-mail address, IP address, card number, phone number) are always
found.  Wide generators also propose tokens that may be secrets, and numbers
that may be telephone, account or identity numbers.  Proposals that have a known
format or stand behind a telling word are always taken.  They are also examples
from which boosted trees learn the make-up of such spans, the rest being
counter-examples, so that spans of the same make-up are found elsewhere.
The cut-off is the lowest score at which proposals held back from training are
right often enough.  The trained trees become one SQL expression, so every text
is scored where it lies.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.store import keep
from clientele.llm.wording import bind
from clientele.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone")
MOST_WEIGHT = 10_000
PARTITIONS = 8
MIN_PRECISION = 0.95

# What must be in a text for a kind to occur, where a match may begin, and the match itself.
FORMATS = {
    "email": ("@", r"(?<![A-Za-z0-9._%+-])", r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9][\x20-]?[0-9]", "", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", "", r"\+[0-9][\x20().0-9-]+[0-9]"),
}

# Tokens long and mixed enough to be a secret, and the words that announce one.
PROPOSED = r"[A-Za-z0-9_/+=-]{12,}+"
TELLING = r"(?i)(passw|pwd|secret|token|api.?key|credential)[a-z_]*[\"']?[\x20]*[=:]?[\x20]*[\"']?$"
KNOWN_SECRET = r"^(AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk_live_[A-Za-z0-9]{16,}|[0-9a-f]{32,})$"

# Account numbers in groups of four, and six to nineteen digits in groups, with the letters that identity numbers have around them.
ACCOUNT = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?(?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
DIGITS = r"[0-9](?:[\x20()./-]{0,2}[0-9]){5,18}+"
NUMBER = rf"(?:[A-Z]{{1,3}}[\x20-]?{DIGITS}(?:[\x20-]?[A-Z])?|\(?{DIGITS}(?:-?[A-Z])?)(?![A-Za-z0-9_/+=-])"
TELLING_NUMBER = (r"(?i)(?<![a-z])(?:(?:tele)?(?:phone|fon)|tel|call|mobile|mobil|cell|fax|handy|ssn|social security|insurance|passport|ausweis|iban|"
                  r"account|konto|id|identity|dni|nif|nie)\.?(?:[\x20-]?(?:no|nr|number|nummer|card|is|me|us|at|on)\b\.?){0,3}[\x20]*[:=#]?[\x20]*$")
KNOWN_NUMBER = r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"
FEATURES = ("chars", "digits", "upper", "lower", "marks", "spaces", "switches", "assigned", "quoted")
BLOCK = 128


def _positions(pieces: Column) -> Column:
    """Spans from alternating gaps and matches: array of struct<start, stop, token, before>.

    Offsets run within blocks of pieces and then over the blocks, so that a
    text with very many matches does not cost their square.
    """
    length = lambda piece: F.length(piece["gap"]) + F.length(piece["token"])

    def block(many: Column) -> Column:
        empty = F.lit(None).cast("array<struct<start:int,stop:int,token:string,before:string>>")
        begin = F.struct(F.lit(0).alias("at"), F.coalesce(empty, F.array().cast(
            "array<struct<start:int,stop:int,token:string,before:string>>")).alias("spans"))

        def step(done: Column, piece: Column) -> Column:
            start = done["at"] + F.length(piece["gap"])
            stop = done["at"] + length(piece)
            return F.struct(stop.alias("at"), F.array_append(done["spans"], F.struct(
                start.alias("start"), stop.alias("stop"), piece["token"].alias("token"),
                F.right(piece["gap"], F.lit(24)).alias("before"))).alias("spans"))

        return F.aggregate(many, begin, step)

    def shift(blocks: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda one, i: bind(
            F.aggregate(F.slice(blocks, 1, i), F.lit(0), lambda total, b: total + b["at"]),
            lambda offset: F.transform(one["spans"], lambda s: F.struct(
                (s["start"] + offset).alias("start"), (s["stop"] + offset).alias("stop"),
                s["token"].alias("token"), s["before"].alias("before"))))))

    cut = lambda whole: F.transform(F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / BLOCK).cast("int")),
                                    lambda b: block(F.slice(whole, b * BLOCK + 1, BLOCK)))
    spans = bind(pieces, lambda whole: F.when(F.size(whole) == 0, None).otherwise(bind(cut(whole), shift)))
    return F.coalesce(spans, F.array().cast("array<struct<start:int,stop:int,token:string,before:string>>"))


def find_pattern(text: Column, begin: str, match: str, needed: str) -> Column:
    """Leftmost non-overlapping matches with their places in code points.

    Each match is taken together with the gap before it, and a search goes on
    only where the last one ended, so one pass over the text finds all.  A
    match begins where ``begin`` allows or right after another.
    """
    start = rf"(?:\G|{begin})" if begin else ""
    whole = F.lit(rf"\G((?s:.*?))({start}{match})")
    pieces = F.arrays_zip(F.regexp_extract_all(text, whole, F.lit(1)).alias("gap"),
                          F.regexp_extract_all(text, whole, F.lit(2)).alias("token"))
    named = F.transform(pieces, lambda p: F.struct(p["gap"].alias("gap"), p["token"].alias("token")))
    return F.when(F.coalesce(text, F.lit("")).rlike(needed), _positions(named)) \
        .otherwise(F.array().cast("array<struct<start:int,stop:int,token:string,before:string>>"))


def _digits(token: Column) -> Column:
    return F.regexp_replace(token, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    return F.aggregate(F.transform(values, doubled), F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, token: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(token, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike(
            "^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(_digits(token)).between(13, 19), _luhn(_digits(token))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(token)).between(9, 15)
    return F.lit(True)


def fixed_spans(text: Column, kind: str) -> Column:
    """Spans of one of the four formats that pass its check."""
    needed, begin, match = FORMATS[kind]
    return F.filter(find_pattern(text, begin, match, needed), lambda span: _valid(kind, span["token"]))


def _account(token: Column) -> Column:
    """Whether the token is an international account number: its digits, letters as 10 to 35, leave 1 when divided by 97."""
    plain = F.replace(token, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "")
    step = lambda rest, c: F.when(c == "", rest).when(c <= "9", (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)
    return F.when(plain.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}$"), F.aggregate(moved, F.lit(0), step) == 1).otherwise(False)


def _known(token: Column, before: Column) -> Column:
    """Whether the format of a proposal or the word before it leaves no doubt."""
    password = before.rlike(TELLING) & token.rlike("[0-9]") & (token.rlike(r"^[^\x20]{12,}$") | before.rlike("[=:][\\x20]*[\"']?$"))
    number = token.rlike(KNOWN_NUMBER) | token.rlike(f"^{NUMBER}$|^{ACCOUNT}$") & before.rlike(TELLING_NUMBER)
    return token.rlike(KNOWN_SECRET) | password | number | _account(token)


def _features(span: Column) -> Column:
    token, before = span["token"], span["before"]
    count = lambda pattern: F.length(F.regexp_replace(token, pattern, "")).cast("double")
    return F.struct(
        span["start"].alias("start"), span["stop"].alias("stop"),
        F.length(token).cast("double").alias("chars"), count("[^0-9]").alias("digits"),
        count("[^A-Z]").alias("upper"), count("[^a-z]").alias("lower"), count("[A-Za-z0-9]").alias("marks"), count("[^\\x20]").alias("spaces"),
        F.size(F.regexp_extract_all(token, F.lit("[0-9](?=[A-Za-z])"), F.lit(0))).cast("double").alias("switches"),
        before.rlike("[=:][\\x20]*[\"']?$").cast("double").alias("assigned"),
        before.rlike("[\"']$").cast("double").alias("quoted"),
        F.xxhash64(token).alias("token"), _known(token, before).cast("double").alias("label"))


def propose(text: Column) -> Column:
    """Tokens and numbers that could be personal, with features; a value is told apart from the name before its ``=``."""
    found = find_pattern(text, r"(?<![A-Za-z0-9_/+=-])(?:[A-Za-z_]{2,20}+=)?", f"(?:{ACCOUNT}|{NUMBER}|{PROPOSED})", f"{PROPOSED}|{DIGITS}")
    name = lambda span: F.regexp_extract(span["token"], "^([A-Za-z_]{2,20}=)", 1)
    split = F.transform(found, lambda span: F.struct(
        (span["start"] + F.length(name(span))).alias("start"), span["stop"].alias("stop"),
        F.substr(span["token"], F.length(name(span)) + 1).alias("token"),
        F.concat(span["before"], name(span)).alias("before")))
    return F.transform(split, _features)


def _tree_sql(node, names: tuple[str, ...]) -> str:
    """A regression tree as nested CASE expressions over the fields of ``c``."""
    if node.numDescendants() == 0:
        return f"{node.prediction()!r}D"
    split = node.split()
    return (f"CASE WHEN c.{names[split.featureIndex()]} <= {split.threshold()!r}D THEN {_tree_sql(node.leftChild(), names)} "
            f"ELSE {_tree_sql(node.rightChild(), names)} END")


def _score_sql(model: GBTClassificationModel) -> str:
    return " + ".join(f"{weight!r}D * ({_tree_sql(tree._call_java('rootNode'), FEATURES)})"
                      for tree, weight in zip(model.trees, model.treeWeights))


def train_selector(spans: DataFrame, most_weight: int = MOST_WEIGHT) -> str:
    """A SQL condition on a proposal ``c`` that says whether to redact it.

    ``spans`` holds one array column ``proposals``.  Copies of a proposal count
    once, and all proposals of equal features are one weighted row.  Examples and
    counter-examples weigh at most ``most_weight`` each in training, so that rare
    examples are never crowded out; a fifth of the tokens is held back and sets the
    cut-off.  Known proposals are redacted whatever the trees say, and alone
    when there is nothing to learn from or no cut-off is precise enough.
    """
    known = "c.label = 1"
    distinct = spans.select(F.explode("proposals").alias("c")).select("c.*").drop("start", "stop").distinct()
    profile = [*FEATURES, "label", "held"]
    rows = distinct.withColumn("held", F.pmod(F.xxhash64("token"), F.lit(5)) == 0).groupBy(*profile).agg(F.count(F.lit(1)).alias("stands_for"))
    # Equal rows in equal partitions and order let a second run learn the same trees.
    rows = keep(rows.repartition(PARTITIONS, *profile).sortWithinPartitions(*profile), "proposals")
    counts = {r.label: r.n for r in rows.where("not held").groupBy("label").agg(F.sum("stands_for").alias("n")).collect()}
    if len(counts) < 2:
        return known
    share = F.when(F.col("label") == 1, min(1.0, most_weight / counts[1.0])).otherwise(min(1.0, most_weight / counts[0.0]))
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.where("not held").withColumn("weight", F.col("stands_for") * share))
    model = GBTClassifier(maxIter=6, maxDepth=3, stepSize=0.4, seed=11, weightCol="weight").fit(table)
    score = _score_sql(model)
    scored = rows.where("held").select(F.struct("*").alias("c")).select(F.expr(score).alias("score"), "c.label", "c.stands_for")
    levels = scored.groupBy("score").agg(F.sum(F.col("label") * F.col("stands_for")).alias("right"), F.sum("stands_for").alias("all")) \
        .orderBy(F.desc("score")).collect()
    right = total = 0.0
    cut = None
    for level in levels:  # one row per distinct sum of leaves
        right, total = right + level["right"], total + level["all"]
        if right >= MIN_PRECISION * total:
            cut = level["score"]
    return known if cut is None else f"({known} OR ({score}) >= {cut!r}D)"


def detect_personal_data(docs: DataFrame, others: list[str] | None = None) -> DataFrame:
    """doc_id, one array of spans per fixed kind, ``secret`` spans, and the columns named in ``others``.

    Secrets are all further personal data: passwords and keys, and telephone,
    account and identity numbers in other formats than the fixed ones.
    Spans are struct<start, stop> in code points, end exclusive.  Null and
    empty texts have none.  A secret that overlaps a span of a fixed kind is
    left out, since that span stays.  Equal rows get equal spans.
    """
    text = F.col("text")
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop")))
    found = docs.select("doc_id", *(others or []), *(plain(fixed_spans(text, kind)).alias(f"_{kind}") for kind in KINDS),
                        propose(text).alias("proposals"))
    found = keep(found, "personal-data")
    fixed = "concat(" + ", ".join(f"_{kind}" for kind in KINDS) + ")"
    apart = f"filter(proposals, c -> not exists({fixed}, b -> b.start < c.stop and c.start < b.stop))"
    chosen = train_selector(found.select(F.expr(apart).alias("proposals")))
    secret = f"transform(filter({apart}, c -> {chosen}), c -> struct(c.start as start, c.stop as stop))"
    return found.withColumn("_secret", F.expr(secret)).drop("proposals")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per fixed kind, a digest of the fixed spans, and all spans as text."""
    rows = detect_personal_data(docs)
    written = lambda kind: F.transform(f"_{kind}", lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["stop"]))
    joined = lambda kinds: F.array_join(F.concat(*map(written, kinds)), ",")
    return rows.select("doc_id", *(F.size(f"_{kind}").cast("long").alias(f"n_{kind}") for kind in KINDS),
                       F.sha2(joined(KINDS), 256).alias("base_sha256"), joined((*KINDS, "secret")).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(load_table(spark, tables_dir, "documents"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs``, same columns, with every span replaced by its kind in brackets."""
    # The other columns travel as one, so that none can clash with those that detection adds.
    row = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))
    found = detect_personal_data(row, ["text", "row"])
    marked = lambda kind: F.transform(f"_{kind}", lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), F.lit(f"[{kind.upper()}]").alias("mark")))
    spans = F.concat(*map(marked, (*KINDS, "secret")))

    def rebuild(ordered: Column) -> Column:
        cut = F.transform(ordered, lambda s, i: bind(
            F.when(i == 0, 0).otherwise(F.get(ordered, F.greatest(i - 1, F.lit(0)))["stop"]), lambda done: F.concat(
                F.substr(F.col("text"), done + 1, F.greatest(F.lit(0), s["start"] - done)),
                F.when(s["stop"] > done, s["mark"]).otherwise(""))))
        return F.concat(F.array_join(cut, ""), F.substr(F.col("text"), F.element_at(ordered, -1)["stop"] + 1))

    text = F.when(F.size(spans) == 0, F.col("text")).otherwise(bind(F.sort_array(spans), rebuild))
    return found.withColumn("text", text).select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
