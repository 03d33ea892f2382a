"""Spans of personal data in texts: checked formats, and learnt candidates beyond them."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from backroom.session import materialize

# Formats by kind. Possessive repeats and the start conditions keep the search
# linear in long runs of the same characters and match the same spans as
# [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+      [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
# [0-9]([\x20-]?[0-9])+                                   \+[0-9][\x20().0-9-]+[0-9]
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser searches whose spans may overlap each other and the formats above.
GENERATORS = {
    "address": r"[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+",
    "key": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+",
    "number": r"[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+",
}
SECRET_BEFORE = r"(?i)(?:token|secret|passw(?:or)?d|key)[\"']?\s*[:=]\s*[\"']?$"
WORD_BEFORE = r"(?i)(?:mail|phone|tel|call|card|account|contact|iban|address|id|no)\W*$"
PHONE_BEFORE = r"(?i)(?:\+|(?:phone|mobile|tel|call|fax)\W*)$"
# What a proposed span must look like to be right.
ADDRESS_FORM = r"^[^@(\[\x20]+\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+$"
CARD_FORM = r"^[0-9]+(?:[\x20-][0-9]+)*$"
CONTEXT = 24
BLOCK = 32
FEATURES = ("characters", "digits", "letters", "marks", "hex", "luhn", "at", "secret_before", "word_before", "quoted",
            "form", "joined", "phone_before", "address", "key", "number")


def _found(text: Column, pattern: str) -> Column:
    """All matches as an array of (start, stop, match, before), in code points."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    parts = F.zip_with(gaps, matches, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), match.alias("match"), F.substring(gap, -CONTEXT, CONTEXT).alias("before")))
    kind = "array<struct<start:int,stop:int,match:string,before:string>>"

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        stop = start + F.length(part["match"])
        span = F.struct(start.alias("start"), stop.alias("stop"), part["match"].alias("match"), part["before"].alias("before"))
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def located(blocks: Column) -> Column:
        """Spans of all blocks, moved behind the blocks before them."""
        offsets = F.transform(blocks, lambda _, i: F.aggregate(F.slice(blocks, F.lit(1), i), F.lit(0), lambda at, b: at + b["at"]))
        return F.flatten(F.zip_with(blocks, offsets, lambda block, at: F.transform(block["spans"], lambda s: F.struct(
            (s["start"] + at).alias("start"), (s["stop"] + at).alias("stop"), s["match"].alias("match"), s["before"].alias("before")))))

    # Appending to an array copies it, so spans are gathered in small blocks. Arrays
    # of one element name a value that is used repeatedly, so that it is computed once.
    initial = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))
    blocks = F.transform(F.array(parts), lambda named: F.transform(
        F.sequence(F.lit(0), F.size(named), F.lit(BLOCK)),
        lambda i: F.aggregate(F.slice(named, i + 1, F.lit(BLOCK)), initial, step)))
    return F.flatten(F.transform(blocks, located))


def _with_parts(spans: Column) -> Column:
    """Spans of digit groups, and within each all neighbouring groups that hold 12 to 19 digits together."""
    def parts(s: Column) -> Column:
        def part(g: Column, h: Column) -> Column:
            before = F.concat(s["before"], F.substring(s["match"], F.lit(1), g["start"]))
            return F.struct((s["start"] + g["start"]).alias("start"), (s["start"] + h["stop"]).alias("stop"),
                            F.substring(s["match"], g["start"] + 1, h["stop"] - g["start"]).alias("match"),
                            F.substring(before, -CONTEXT, CONTEXT).alias("before"))

        # The array of one element names the groups, so that they are searched once.
        return F.flatten(F.transform(F.array(_found(s["match"], "[0-9]++")), lambda groups: F.flatten(F.transform(
            groups, lambda g, i: F.transform(
                F.filter(F.slice(groups, i + 1, F.lit(19)), lambda h: (h["stop"] - g["start"]).between(12, 55)
                         & (h["stop"] - g["start"] < F.length(s["match"]))),
                lambda h: part(g, h))))))

    several = F.filter(spans, lambda s: F.length(s["match"]) > 12)
    inner = F.filter(F.flatten(F.transform(several, parts)), lambda s: F.length(_digits(s["match"])).between(12, 19))
    return F.concat(spans, inner)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _valid(kind: str, match: Column) -> Column:
    digits = _digits(match)
    return {
        "email": F.lit(True),
        "ip": match.rlike(r"^(?:0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"),
        "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def _checked(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda s: _valid(kind, s["match"]))


def _written(spans: Column) -> Column:
    """kind:start:stop of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _tagged(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"),
                                                 s["match"].alias("match"), s["before"].alias("before")))


def candidates(docs: DataFrame) -> DataFrame:
    """Per row a key `row`, doc_id, `base` (spans of checked formats by kind) and `proposed` spans."""
    none = "array<struct<kind:string,start:int,stop:int,match:string,before:string>>"
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text")).withColumn(
        "numbers", F.col("text").rlike("[0-9]"))
    # Most texts hold neither a digit nor an @ and skip the searches.
    needs = {"email": F.contains("text", F.lit("@")), "phone": F.col("numbers") & F.contains("text", F.lit("+")),
             "address": F.col("text").rlike(r"@|\(at\)|\[at\]")}

    def searched(patterns: dict[str, str], check: bool) -> Column:
        found = []
        for kind, pattern in patterns.items():
            spans = _found(F.col("text"), pattern)
            if check:
                spans = _checked(kind, spans)
            elif kind == "number":
                spans = _with_parts(spans)
            found.append(F.when(needs.get(kind, F.col("numbers")), _tagged(kind, spans)).otherwise(F.array().cast(none)))
        return F.concat(*found)

    return rows.select("row", "doc_id", searched(FORMATS, True).alias("base"), searched(GENERATORS, False).alias("proposed"))


def described(found: DataFrame) -> DataFrame:
    """One row per proposed span with FEATURES, whether it overlaps a base span, and a `label`.

    The label is 1 for spans that pass the checks of their kind: addresses with
    a full host name, keys introduced as a secret, 12 to 19 digits with a valid
    Luhn sum that stand free, and 8 to 15 digits introduced as a phone. All
    others are 0.
    """
    spans = found.select("row", "base", F.explode("proposed").alias("s")).select("row", "base", "s.*")
    digits, size = _digits(F.col("match")), F.length("match")
    letters = F.length(F.regexp_replace("match", "[^A-Za-z]+", ""))
    overlaps = F.exists("base", lambda b: (b["start"] < F.col("stop")) & (F.col("start") < b["stop"]))
    secret = F.col("before").rlike(SECRET_BEFORE)
    measured = spans.select(
        "row", "kind", "start", "stop", overlaps.alias("known"),
        size.alias("characters"), F.length(digits).alias("digits"), letters.alias("letters"),
        (size - F.length(digits) - letters).alias("marks"), F.col("match").rlike("^[0-9a-fA-F]+$").alias("hex"),
        (F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)).alias("luhn"), F.contains("match", F.lit("@")).alias("at"),
        secret.alias("secret_before"), F.col("before").rlike(WORD_BEFORE).alias("word_before"),
        F.col("before").rlike("[\"'=:]$").alias("quoted"),
        F.when(F.col("kind") == "address", F.col("match").rlike(ADDRESS_FORM)).otherwise(F.col("match").rlike(CARD_FORM)).alias("form"),
        F.col("before").rlike("[A-Za-z0-9]$").alias("joined"), F.col("before").rlike(PHONE_BEFORE).alias("phone_before"),
        *((F.col("kind") == k).alias(k) for k in GENERATORS))
    card = (F.col("form") == 1) & (F.col("luhn") == 1) & (F.col("joined") == 0)
    phone = (F.col("phone_before") == 1) & F.col("digits").between(8, 15)
    label = (F.when(F.col("kind") == "address", F.col("form") == 1).when(F.col("kind") == "key", F.col("secret_before") == 1)
             .otherwise(card | phone))
    return measured.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES}).withColumn(
        "label", label.cast("double"))


def _scored(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("p", vector_to_array("probability")[1])


def calibrated(model: GBTClassificationModel, rows: DataFrame, precision: float) -> float:
    """The lowest score, in steps of 0.01, from which `precision` of the rows above it are labelled 1."""
    bins = _scored(model, rows).groupBy(F.floor(F.col("p") * 100).alias("bin")).agg(
        F.sum("label").alias("hits"), F.count("*").alias("n")).orderBy(F.desc("bin")).collect()
    threshold, hits, n = 2.0, 0.0, 0
    for b in bins:
        hits, n = hits + b["hits"], n + b["n"]
        if hits >= precision * n:
            threshold = b["bin"] / 100
    return threshold


def parted(proposed: DataFrame, training_rows: int) -> tuple[DataFrame, DataFrame]:
    """About `training_rows` spans to learn from, half of them all at most, and all others that touch no checked span."""
    share = min(0.5, training_rows / max(proposed.count(), 1))
    return proposed.where(F.col("draw") < share), proposed.where((F.col("draw") >= share) & ~F.col("known"))


def personal_data(docs: DataFrame, precision: float = 0.98, training_rows: int = 20_000) -> DataFrame:
    """Spans of personal data of every document.

    `docs` has doc_id and text; other columns are ignored. Matches of FORMATS
    that pass their checks (parts of an ip up to 255, 16 to 19 digits and the
    Luhn sum of a card, 8 to 15 digits of a phone) are always reported.

    GENERATORS propose further, overlapping spans. Boosted trees learn from
    their format and context which ones pass the checks of their kind (see
    `described`), on a random sample of about `training_rows` spans; the score
    from which `precision` of all other spans that touch no checked one is right
    becomes the threshold. Proposed spans above it that touch no checked span are added;
    where they overlap, the longest stays, then the first by kind. Without spans
    of both labels nothing is added.

    Returns one row per input row: doc_id, base and spans, arrays of (kind,
    start, stop) in code points, stop exclusive, in the order of FORMATS and
    GENERATORS and then of start. Null and empty texts have no spans.
    """
    found = materialize(candidates(docs), "span-candidates")
    proposed = materialize(described(found).withColumn("draw", F.rand(1)), "proposed-spans")
    keep = "array<struct<kind:string,start:int,stop:int>>"
    base = F.transform("base", lambda b: F.struct(b["kind"].alias("kind"), b["start"].alias("start"), b["stop"].alias("stop")))
    learn, judge = (VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(h)
                    for h in parted(proposed, training_rows))
    if learn.select("label").distinct().count() < 2:
        return found.select("doc_id", base.cast(keep).alias("base"), base.cast(keep).alias("spans"))
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(learn)
    threshold = calibrated(model, judge, precision)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(proposed.where("not known"))
    order = F.array(*(F.lit(k) for k in GENERATORS))
    span = F.struct((F.col("start") - F.col("stop")).alias("shorter"), F.array_position(order, F.col("kind")).alias("rank"),
                    "kind", "start", "stop")
    # Spans are weighed against each other only within a stretch of overlapping ones.
    by_start = Window.partitionBy("row").orderBy("start", "stop", "kind")
    reached = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    chosen = (
        _scored(model, rows).where(F.col("p") >= threshold).select("row", "kind", "start", "stop")
        .withColumn("apart", F.when(reached > F.col("start"), 0).otherwise(1))
        .withColumn("stretch", F.sum("apart").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "stretch").agg(F.sort_array(F.collect_list(span)).alias("chosen")))

    def free(taken: Column, s: Column) -> Column:
        clash = F.exists(taken, lambda t: (t["start"] < s["stop"]) & (s["start"] < t["stop"]))
        return F.when(clash, taken).otherwise(F.concat(taken, F.array(s)))

    kind = "array<struct<shorter:int,rank:bigint,kind:string,start:int,stop:int>>"
    chosen = chosen.select("row", F.aggregate("chosen", F.array().cast(kind), free).alias("added")).groupBy("row").agg(
        F.flatten(F.collect_list("added")).alias("added"))
    added = F.sort_array(F.transform("added", lambda s: F.struct(s["rank"].alias("rank"), s["start"].alias("start"),
                                                               s["stop"].alias("stop"), s["kind"].alias("kind"))))
    added = F.transform(added, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))
    chosen = chosen.select("row", added.cast(keep).alias("added"))
    return found.join(chosen, "row", "left").select(
        "doc_id", base.cast(keep).alias("base"),
        F.concat(base.cast(keep), F.coalesce("added", F.array().cast(keep))).alias("spans"))


def written(spans: str) -> Column:
    """A spans column as text: kind:start:stop of each span, comma-joined."""
    return _written(F.col(spans))
