"""Personal data in texts: fixed patterns, and boosted trees over looser candidates."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from faremill.llm.fingerprints import bind
from faremill.llm.staging import Staging

KINDS = ("email", "ip", "card", "phone")
#: The sure patterns.  Possessive repeats and the looks behind keep very long runs of one class linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: High-recall generators: the same kinds with other separators, without prefix, or spelled out.
CANDIDATES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:(?:\.|\x20\.\x20|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9])[0-9](?:[\x20./-]{0,2}+[0-9]){12,18}+(?![0-9])",
    "phone": r"(?<![0-9+])[+(]?[0-9](?:[\x20()./-]{0,3}+[0-9]){7,14}+(?![0-9])",
}
CONTEXT_CHARS = 24
#: Evidence that does not depend on the sure patterns: words before a candidate, known formats, check digits.
PHONE_WORDS = r"(?i)\b(?:tel|telephone|phone|call|mobile|cell|fax|whatsapp|tel[eé]fono|m[oó]vil|t[eé]l[eé]phone|t[eé]l|telefon|handy)\b"
OTHER_WORDS = r"(?i)\b(?:order|invoice|ticket|version|isbn|issn|serial|id|ref|token|key)\b[^A-Za-z]*$"
PHONE_FORMATS = r"^(?:\(?[2-9][0-9]{2}\)?[\x20.-]{1,2}[2-9][0-9]{2}[\x20.-][0-9]{4}|0[1-9](?:[\x20.-][0-9]{2}){4})$"
NO_PHONE = r"^(?:[0-9]+(?:\.[0-9]+){3}|[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}.*|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4})$"
CARD_ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
MAIL_DOMAINS = r"(?i)(?:\.|[)\]])\x20?(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|us|ca|mx|br)$"
#: Bins of a feature's values.  Up to their square of different candidates are looked at whole to place them.
BINS = 1024
#: Share of personal data that a kind's candidates above its threshold must reach, each scored by trees that did not learn from it.
PRECISION = 0.95


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(number), i + 1, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.rlike(v, F.lit(rf"^{OCTET}(?:\.{OCTET}){{3}}$")),
    "card": lambda v: F.when(F.length(digits(v)).between(16, 19), passes_luhn(digits(v))).otherwise(False),
    "phone": lambda v: F.length(digits(v)).between(8, 15),
}


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Array of (kind, start, end, value) of a pattern's matches from left to right, in code points.

    The texts between the matches, from a split at the same pattern, give their places.
    """
    empty = "array<struct<kind:int,start:int,end:int,value:string>>"
    order = F.lit(KINDS.index(kind))

    def place(found: Column, gaps: Column) -> Column:
        def add(state: Column, i: Column) -> Column:
            value = F.get(found, i)
            start = state["at"] + F.length(F.get(gaps, i))
            end = start + F.length(value)
            span = F.struct(order.alias("kind"), start.alias("start"), end.alias("end"), value.alias("value"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(empty).alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, add, lambda s: s["spans"])

    return bind(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) == 0, F.array().cast(empty)).otherwise(
            bind(F.split(text, pattern, -1), lambda gaps: place(found, gaps))
        ),
    )


def spell(spans: Column) -> Column:
    """kind:start:end of sorted spans, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def evidence(value: Column, number: Column, before: Column, kind: Column) -> Column:
    """1 for candidates that are surely personal data, 0 for those that surely are not, else null."""
    inside = F.rlike(before, F.lit(r"[0-9A-Za-z_]$|[0-9][\x20./-]{1,3}$"))
    card = F.length(number).between(13, 19) & F.rlike(number, F.lit(CARD_ISSUERS)) & passes_luhn(number)
    phone = F.when(inside | F.rlike(value, F.lit(NO_PHONE)) | F.rlike(before, F.lit(OTHER_WORDS)), 0.0).when(
        F.rlike(before, F.lit(PHONE_WORDS)) | F.rlike(value, F.lit(PHONE_FORMATS)), 1.0
    )
    return (
        F.when(kind == KINDS.index("card"), F.when(card & ~inside, 1.0).otherwise(0.0))
        .when(kind == KINDS.index("phone"), phone)
        .otherwise(F.when(F.rlike(value, F.lit(MAIL_DOMAINS)), 1.0).when(F.rlike(value, F.lit("[0-9]$")), 0.0))
    )


def candidate_features(found: DataFrame) -> DataFrame:
    """One row per candidate: its span, whether a sure match covers it, its evidence as label, and features of its form."""
    rows = found.select("id", "sure", F.explode("loose").alias("c"))
    value, number = F.col("c.value"), digits(F.col("c.value"))
    covered = F.exists("sure", lambda s: (s["start"] < F.col("c.end")) & (s["end"] > F.col("c.start")))
    as_number = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    features = {
        **{f"is_{k}": as_number(F.col("c.kind") == KINDS.index(k)) for k in CANDIDATES},
        "length": F.length(value).cast("double"), "digits": F.length(number).cast("double"),
        "breaks": F.length(F.regexp_replace(value, "[0-9A-Za-z]", "")).cast("double"),
        "bracket": as_number(value.contains("(")), "spelled": as_number(F.rlike(value, F.lit("[(\\[](?:at|dot)[)\\]]"))),
        "spaced": as_number(value.contains(" ")), "first": F.coalesce(F.substring(number, 1, 1).try_cast("double"), F.lit(-1.0)),
    }
    label = evidence(value, number, F.col("c.before"), F.col("c.kind"))
    rows = rows.select("id", "c.kind", "c.start", "c.end", covered.alias("covered"), label.alias("label"), *(c.alias(n) for n, c in features.items()))
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)


def lowest_sure_score(graded: list[Row]) -> float | None:
    """The lowest score above which candidates are right as often as ``PRECISION`` asks.

    Given are the ``right`` ones and all ``rows`` of each score, from high to low.
    """
    right, rows, lowest = 0.0, 0, None
    for row in graded:
        right, rows = right + row["right"], rows + row["rows"]
        if right >= PRECISION * rows:
            lowest = row["score"]
    return lowest


def select_candidates(candidates: DataFrame) -> DataFrame:
    """Candidates that no sure match covers and that are personal data by evidence or, without any, by the trees.

    The trees learn from all candidates with evidence, covered or not, which
    forms personal data takes.  Each kind's threshold comes from candidates
    that no sure match covers, as only such are selected; so how common they
    are does not count against them.  All of these with evidence count: each
    half is scored by trees that learned from the other half.  Candidates of
    one form count as one row with their number as weight, so the trees see
    few rows.
    """
    staging = Staging(candidates.sparkSession)
    half = (F.xxhash64("id", "start", "kind") % 2 == 0).alias("half")
    known = candidates.where("label is not null").groupBy("kind", "covered", half, "label", vector_to_array("features").alias("form"))
    known = known.agg(F.count("*").cast("double").alias("rows"))
    known = staging.write(known.withColumn("features", array_to_vector("form")), "known")

    def learn(rows: DataFrame, name: str) -> GBTClassificationModel | None:
        """Trees that tell the labels apart, or None if there is only one."""
        # In a fixed order, so that reruns learn the same trees.
        learned = rows.groupBy("label", "form").agg(F.sum("rows").alias("rows")).orderBy("form", "label")
        learned = staging.write(learned.withColumn("features", array_to_vector("form")), name)
        if learned.select("label").distinct().count() < 2:
            return None
        return GBTClassifier(maxIter=8, maxDepth=3, maxBins=BINS, weightCol="rows", seed=1).fit(learned)

    open_ones = candidates.where("not covered")
    given = open_ones.where("label = 1").select("id", "kind", "start", "end", F.lit(1.0).alias("score"))
    model = learn(known, "learned")
    if model is None:
        return given
    score = vector_to_array("probability")[1]
    halves = {"half": learn(known.where("not half"), "learned-other"), "not half": learn(known.where("half"), "learned-half")}
    tested = [m.transform(known.where("not covered").where(rows)).select("kind", score.alias("score"), "label", "rows") for rows, m in halves.items() if m]
    if not tested:
        return given
    tested = reduce(DataFrame.union, tested).groupBy("kind", "score")
    graded = tested.agg(F.sum(F.col("label") * F.col("rows")).alias("right"), F.sum("rows").alias("rows")).orderBy(F.desc("score")).collect()
    lowest = {k: lowest_sure_score([r for r in graded if r["kind"] == k]) for k in range(len(KINDS))}
    enough = F.lit(False)
    for kind, least in lowest.items():
        if least is not None:
            enough |= (F.col("kind") == kind) & (score >= least)
    judged = model.transform(open_ones.where("label is null")).where(enough)
    return given.union(judged.select("id", "kind", "start", "end", score.alias("score")))


def find_private_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (key, sure, spans) for every document: arrays of (kind, start, end), sorted.

    ``sure`` holds what the fixed patterns find, ``spans`` these and the
    candidates selected by the trees; of overlapping candidates the best
    stays.  Kinds number ``KINDS``; places count code points, ends are
    exclusive.  Null and empty texts have no spans.  Keys may be null or
    repeated.
    """
    staging = Staging(documents.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    plain = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    checked = lambda kind: F.filter(matches(F.col("text"), kind, PATTERNS[kind]), lambda s: CHECKS[kind](s["value"]))
    sure = F.concat(*(F.transform(checked(kind), plain) for kind in KINDS))
    start_of = lambda s: F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
    before = lambda s: F.substring(F.col("text"), start_of(s) + 1, s["start"] - start_of(s))
    loose = F.concat(*(F.transform(matches(F.col("text"), k, p), lambda s: s.withField("before", before(s))) for k, p in CANDIDATES.items()))
    found = documents.select(F.col(key).alias("key"), body.alias("text")).select("key", F.monotonically_increasing_id().alias("id"), sure.alias("sure"), loose.alias("loose"))
    found = staging.write(found, "found")
    chosen = select_candidates(candidate_features(found))
    more = chosen.groupBy("id").agg(F.collect_list(F.struct("score", "kind", "start", "end")).alias("more"))
    beaten = lambda s, all_spans: F.exists(all_spans, lambda o: (o["start"] < s["end"]) & (o["end"] > s["start"]) & (o > s))
    kept = bind(F.col("more"), lambda m: F.filter(m, lambda s: ~beaten(s, m)))
    more = more.select("id", F.transform(kept, plain).alias("more"))
    spans = F.array_sort(F.concat("sure", F.coalesce("more", F.array().cast("array<struct<kind:int,start:int,end:int>>"))))
    return found.join(more, "id", "left").select(F.col("key").alias(key), "sure", spans.alias("spans"))


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets.

    Overlapping spans become one, named after the first.  Null texts stay null.
    """
    body = F.col(f"`{text}`")
    # Equal texts have equal spans, so a digest leads from these back to the documents, which are not stored again.
    rows = documents.withColumn("_digest", F.sha2(body.cast("binary"), 256))
    found = find_private_data(rows, "_digest", text).where(F.size("spans") > 0).groupBy("_digest").agg(F.first("spans").alias("spans"))
    spans = found.select("_digest", F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).alias("_spans"))
    name = lambda s: F.concat(F.lit("<"), F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), F.lit(">"))

    def add(state: Column, s: Column) -> Column:
        new = F.array(F.substring(body, state["at"] + 1, s["start"] - state["at"]), name(s))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] >= state["at"], F.concat(state["parts"], new)).otherwise(state["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(body, s["at"] + 1, F.length(body)))
    clean = F.when(F.col("_spans").isNull(), body).otherwise(F.aggregate("_spans", start, add, rest))
    return rows.join(spans, "_digest", "left").withColumn(text, clean).select(*(f"`{c}`" for c in documents.columns))
