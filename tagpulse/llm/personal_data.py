"""Personal data in texts: exact patterns, and candidates judged by boosted trees.

Base spans follow fixed patterns with a check (address parts, Luhn digits,
number of digits).  Wider patterns propose further candidates that may overlap:
numbers in groups, account numbers, disguised mail addresses, assigned secrets,
private keys, issued tokens and IPv6 addresses.
Checks and clear formats settle many of them: an assigned secret is personal
data, a date is not.  Gradient-boosted trees learn from these by format and the
words before, and judge only the candidates left open.  The cut-off is the lowest
one that keeps the wanted precision on settled candidates set aside.

Everything runs on DataFrame functions inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.sources.workspace import materialize

# Possessive quantifiers keep matching linear; \G and the lookbehind start an address only where a run of its letters does.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PRESENT = {"email": "@", "ip": ".", "phone": "+"}  # texts without these can't match
OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
CANDIDATES = {
    "number": r"(?<![0-9A-Za-z])\(?[0-9](?:(?:\.|[ ()-]*+)[0-9]){5,}+",
    "account": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?\b",
    "address": r"(?<![\w.+-])[\w.+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}+(?:(?:\.| dot )[\w-]{1,63}+)+",
    "secret": r"(?i)\b(?:token|secret|password|passwd|pwd|api[_-]?key|access[_-]?key)\b[\"']? ?[:=] ?[\"']?[^\s\"']{8,}+",
    "key": r"-----BEGIN (?:[A-Z0-9]+ ){0,3}?PRIVATE KEY(?: BLOCK)?-----[^-]*+(?:-[^-]++)*+-----END [A-Z0-9 ]+-----",
    # Issued tokens that their first letters give away, and signed web tokens.
    "token": r"(?<![\w-])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_\w{36,}+|github_pat_\w{22,}+|glpat-[\w-]{20,}+|xox[abeoprs]-[\w-]{10,}+"
    r"|[rs]k_live_\w{16,}+|sk-[\w-]{20,}+|AIza[\w-]{35}|eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+)(?![\w-])",
    "ip6": r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=[0-9A-Fa-f]{3,4}:)(?=[A-Fa-f:]*[0-9])"
    r"(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
}
CERTAIN = ["secret", "key", "token", "ip6"]  # personal data by their format alone
# Numbers that are no personal data: dates, spans of years, decimals, versions, and what looks like an address or card but fails its check.
DAY, MONTH, YEAR = "(?:0?[1-9]|[12][0-9]|3[01])", "(?:0?[1-9]|1[0-2])", "(?:1[5-9]|20)[0-9]{2}"
PLAIN_NUMBER = "|".join([
    f"^{YEAR}[.-]{MONTH}[.-]{DAY}(?: [0-9]{{1,2}})?$", f"^(?:{DAY}[.-]{MONTH}|{MONTH}[.-]{DAY})[.-]{YEAR}(?: [0-9]{{1,2}})?$",
    f"^{YEAR}(?: ?- ?{YEAR})+$", r"^[0-9]{1,2}\.[0-9]+$", r"^[0-9]+(?:\.[0-9]+)*\.[0-9](?:\.[0-9]+)*$", r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$",
    "^[0-9](?:[ -]?[0-9]){15,18}$",
])
CUES = {
    "cue_call": r"(?i)\b(?:tel|phone|call|fax|mobile|t[eé]l[eé]fono|telefon|t[eé]l[eé]phone)\b",
    "cue_pay": r"(?i)\b(?:card|visa|iban|account|konto|cuenta|compte|carte)\b",
    "cue_mail": r"(?i)\b(?:mail|e-mail|contact|write|correo|courriel)\b",
}
SPANS = "array<struct<start:int,end:int,value:string>>"
# Without the signs that the checks themselves ask for (@, + and =), which open candidates lack.
FEATURES = ["size", "digits", "capitals", "letters", "breaks", "dots", "longest", *CUES]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as ``start, end, value`` in code points, end exclusive.

    The text between the matches gives their places: each starts where the
    lengths of all before it end.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(SPANS)
    begin = F.struct(F.lit(0).alias("at"), F.lit(0).alias("i"), none.alias("spans"))

    def add(acc: Column, value: Column) -> Column:
        start = acc["at"] + F.get(gaps, acc["i"])
        end = start + F.length(value)
        return F.struct(
            end.alias("at"), (acc["i"] + 1).alias("i"),
            F.array_append(acc["spans"], F.struct(start.alias("start"), end.alias("end"), value.alias("value"))).alias("spans"),
        )

    return F.when(F.size(hits) > 0, F.aggregate(hits, begin, add, lambda acc: acc["spans"])).otherwise(none)


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    return {
        "email": F.lit(True),
        "ip": value.rlike(OCTETS),
        "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def base_spans(text: Column, kind: str) -> Column:
    """Matches of one fixed pattern that pass its check."""
    found = F.filter(find_spans(text, BASE[kind]), lambda s: _valid(kind, s["value"]))
    return F.when(F.contains(text, F.lit(PRESENT[kind])), found).otherwise(F.array().cast(SPANS)) if kind in PRESENT else found


def _account_checks(value: Column) -> Column:
    """ISO 7064 remainder of an account number: letters count from 10, the first four signs go last."""
    plain = F.regexp_replace(value, " ", "")
    signs = F.split(F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4)), "")
    numbers = F.transform(signs, lambda c: F.when(c.rlike("[A-Z]"), F.ascii(c) - 55).otherwise(F.ascii(c) - 48))
    rest = F.aggregate(numbers, F.lit(0), lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


def _without_next_words(value: Column) -> Column:
    """An account number without capitals of the text after it: the longest run of its groups that passes the check."""
    groups = F.split(value, " ")
    runs = F.transform(F.sequence(F.size(groups), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(groups, 1, n), " "))
    return F.coalesce(F.get(F.filter(runs, _account_checks), F.lit(0)), value)


def _propose(text: Column, kind: str) -> Column:
    """Candidates of one wide pattern, each with the 30 signs before it."""
    found = find_spans(text, CANDIDATES[kind])
    if kind == "account":
        trimmed = F.transform(found, lambda s: F.struct(s["start"].alias("start"), _without_next_words(s["value"]).alias("value")))
        found = F.transform(trimmed, lambda s: F.struct(s["start"].alias("start"), (s["start"] + F.length(s["value"])).alias("end"), s["value"].alias("value")))
    return F.transform(found, lambda s: F.struct(
        F.lit(kind).alias("type"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        F.substring(text, F.greatest(s["start"] - 29, F.lit(1)), F.least(s["start"], F.lit(30))).alias("before"),
    ))


def _with_features(candidates: DataFrame) -> DataFrame:
    """``candidates`` with ``FEATURES``; a number after + is described without its country code, which open ones lack."""
    before = F.col("before")
    value = F.when(before.endswith("+"), F.regexp_replace("value", "^[0-9]{1,3}[ .-]?", "")).otherwise(F.col("value"))
    count = lambda pattern: F.length(F.regexp_replace(value, f"[^{pattern}]", "")).cast("double")
    return candidates.withColumns({
        "size": F.length(value).cast("double"), "digits": count("0-9"), "capitals": count("A-Z"), "letters": count("a-z"),
        "breaks": count(" ()-"), "dots": count("."),
        "longest": F.array_max(F.transform(F.split(value, "[^0-9A-Za-z]+"), F.length)).cast("double"),
        **{name: before.rlike(pattern).cast("double") for name, pattern in CUES.items()},
    })


def _certain(candidate: Column) -> Column:
    """True for candidates that are personal data by themselves: those of a ``CERTAIN`` type and checked account numbers."""
    return candidate["type"].isin(CERTAIN) | ((candidate["type"] == "account") & _account_checks(candidate["value"]))


def _label(known: Column, certain: Column, kind: Column, value: Column) -> Column:
    """1 for personal data, 0 for anything that clearly is none, null for a candidate left open."""
    return F.when(known | certain, 1.0).when((kind == "account") | ((kind == "number") & value.rlike(PLAIN_NUMBER)), 0.0)


def _train(candidates: DataFrame, precision: float, trees: int, depth: int):
    """Trees and their cut-off from all settled candidates, or None if these are all of one sort.

    Candidates that look alike to the trees are one row, weighted by their number.
    """
    settled = candidates.filter("label IS NOT NULL").withColumn("aside", F.pmod(F.xxhash64("value"), F.lit(4)) == 0)
    alike = settled.groupBy("aside", "label", vector_to_array("features").alias("values")).agg(F.count("*").cast("double").alias("n"))
    rows = materialize(alike.select("aside", "label", array_to_vector("values").alias("features"), "n"))
    fit, aside = rows.filter("NOT aside"), rows.filter("aside")
    if fit.select("label").distinct().count() < 2:
        return None
    bins = max(32, math.isqrt(fit.count()) + 1)  # with fewer, Spark would look for split points in a sample
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7, weightCol="n", maxBins=bins).fit(fit)
    scored = model.transform(aside).select("label", "n", F.round(vector_to_array("probability")[1], 3).alias("p"))
    seen = right = 0
    cut = None
    for row in scored.groupBy("p").agg(F.sum("n").alias("n"), F.sum(F.col("label") * F.col("n")).alias("r")).orderBy(F.desc("p")).collect():
        seen, right = seen + row.n, right + row.r
        if right >= precision * seen:
            cut = row.p
    return None if cut is None else (model, max(cut - 0.0005, 0.5))


def find_personal_data(
    docs: DataFrame, keep: list[str], precision: float = 0.98, trees: int = 8, depth: int = 3
) -> DataFrame:
    """Personal data of every text: one array of ``start, end, value`` per base kind, and ``added`` spans.

    ``added`` has the accepted candidates (also with ``type``) that touch no
    base span.  Trees are fitted on all settled candidates; where
    these are too few or too alike to learn from, the checks decide alone.  A null text
    has no spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    source = docs.select(F.struct(*keep).alias("row"), text.alias("text"))
    proposed = F.concat(*(_propose(F.col("text"), kind) for kind in CANDIDATES))
    found = source.select("row", *(base_spans(F.col("text"), k).alias(k) for k in BASE), proposed.alias("proposed"))
    found = materialize(found.withColumn("number", F.monotonically_increasing_id()))

    base = F.concat(*BASE)
    touching = lambda c: F.exists(base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    judged = F.transform("proposed", lambda c: F.struct(c.alias("c"), touching(c).alias("known"), _certain(c).alias("certain")))
    # Digits of an account or secret are no number of their own, and a token inside a longer secret is part of it.
    overlap = lambda p, q: (q["c"]["start"] < p["c"]["end"]) & (p["c"]["start"] < q["c"]["end"])
    within = lambda p, q: (q["c"]["start"] <= p["c"]["start"]) & (p["c"]["end"] <= q["c"]["end"]) & (q["c"]["value"] != p["c"]["value"])
    covered = lambda p: F.exists("judged", lambda q: q["certain"] & F.when(p["certain"], within(p, q)).otherwise(overlap(p, q)))
    own = F.filter("judged", lambda p: ~covered(p))
    marked = found.select("number", *BASE, judged.alias("judged")).select("number", F.explode(own).alias("p"))
    candidates = marked.select("number", "p.c.*", "p.known", "p.certain")
    label = _label(F.col("known"), F.col("certain"), F.col("type"), F.col("value"))
    candidates = _with_features(candidates).withColumn("label", label)
    candidates = materialize(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates).drop(*FEATURES))

    trained = _train(candidates, precision, trees, depth)
    empty = F.array().cast("array<struct<start:int,end:int,type:string,value:string>>")
    accepted = candidates.filter(~F.col("known"))
    columns = ["number", "start", "end", "type", "value"]
    certain = accepted.filter("label = 1").select(*columns)
    if trained is None:
        accepted = certain
    else:
        model, cut = trained
        judged = model.transform(accepted.filter("label IS NULL")).filter(vector_to_array("probability")[1] >= cut)
        accepted = certain.union(judged.select(*columns))
    added = accepted.groupBy("number").agg(F.array_sort(F.collect_list(F.struct("start", "end", "type", "value"))).alias("added"))
    return found.join(added, "number", "left").select("row.*", *BASE, F.coalesce("added", empty).alias("added"))
