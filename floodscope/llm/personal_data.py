"""Personal data in texts: fixed patterns, plus spans found by weak supervision.

Four kinds follow fixed rules: e-mail addresses, IP addresses, payment cards and
international phone numbers.  Other spellings (phone numbers without a country code,
e-mail addresses written with "(at)", IPv6 addresses) are only candidates.  Three
labelers vote on each candidate: its shape, a gazetteer and its context.  Expectation
maximisation estimates from their agreement how reliable each labeler is, and its
beliefs train a naive Bayes classifier over the features of a span.  Both work on the
counts of distinct vote and feature patterns, a table whose size does not depend on the
corpus, and the classifier returns to the rows as the set of patterns it accepts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.llm.text import text_or_empty
from floodscope.session import checkpointed
from floodscope.sources.tables import read_table

# Possessive repeats and the test for the start of a run keep matching linear in the
# length of a text; the matches are those of the plain patterns.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",  # shorter runs are no cards
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATES = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]{1,63}+"
             r"(?: ?(?:\.|[(\[](?:dot|DOT)[)\]]) ?[A-Za-z]{2,24}+)++",
    # Eight groups, or up to seven with "::" for the missing ones.
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}+:){7}[0-9A-Fa-f]{1,4}+(?![0-9A-Fa-f:])"
          r"|(?<![\w:])(?=:*+[0-9A-Fa-f])(?!(?::*+[0-9A-Fa-f]++){8})(?:[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{1,4}+)*+)?+"
          r"::(?:[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{1,4}+)*+)?+(?![\w:])",
    "phone": r"(?<![0-9-])(?:\([0-9]{3}\)|[0-9]{3})[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
}
KINDS = list(PATTERNS)
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Words that announce personal data, in the languages of the corpus.
CUES = r"(?i)(?:phone|tel|call|mobile|fax|contact|mail|address|telefon|anruf|adresse|tél|courriel|teléfono|correo|\+[0-9]{1,3})\W{0,3}$"
# Words that announce another number or name: what follows is a known counter-example.
COUNTER_CUES = r"(?i)\b(?:order|invoice|ref|reference|ticket|item|part|serial|version|bestellung|rechnung|commande|facture|pedido|factura)\W{0,3}$"
# Area codes and exchanges of the North American numbering plan start with 2 to 9 and do not end in 11, and no
# area code has a 9 in the middle; common top-level domains; prefixes of assigned IPv6 ranges.
GAZETTEER = {"phone": r"^\(?[2-9](?!11)[0-8][0-9]\)?[\x20.-]?[2-9](?!11)[0-9]{2}",
             "email": r"(?i)(?:com|org|net|edu|gov|info|eu|at|be|ca|ch|de|es|fr|io|it|jp|mx|nl|pl|se|uk|us)$",
             "ip": r"(?i)^(?:2|fc|fd|fe80)"}
# Candidates that all labelers accept or reject, added to those found with this share of their number, so that
# the estimate knows which side is which however one-sided the texts are.
ANCHOR_SHARE = 0.1
CONTEXT_CHARS = 16
CHUNK = 64
VOTES = ("shape", "gazetteer", "context")


def _luhn(digits: Column) -> Column:
    def step(total: Column, k: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - k + 1, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(k % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), step) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _sum(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda total, p: total + p["skipped"] + p["length"])


def _located(text: Column, matches: Column, pattern: str) -> Column:
    """Array of (start, end, value, before, after) for the successive matches of ``pattern``; ends are exclusive.

    The text between the matches gives their places: the lengths are summed up in chunks, so the
    work grows with the number of matches.  ``before`` and ``after`` are the text around a match,
    up to the next match.
    """
    gaps = F.split(text, pattern, -1)
    pieces = _let(gaps, lambda g: F.transform(F.filter(
        F.arrays_zip(g.alias("gap"), matches.alias("value"), F.slice(g, F.lit(2), F.size(g)).alias("next")), lambda p: p["value"].isNotNull()),
        lambda p: F.struct(F.length(p["gap"]).alias("skipped"), F.length(p["value"]).alias("length"), p["value"].alias("value"),
                           F.right(p["gap"], F.lit(CONTEXT_CHARS)).alias("before"), F.left(p["next"], F.lit(1)).alias("after"))))
    chunks = _let(pieces, lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_) / CHUNK).cast("int")), lambda c: F.slice(all_, c * CHUNK + 1, F.lit(CHUNK))))

    def placed(chunk: Column, begin: Column) -> Column:
        def place(piece: Column, nth: Column) -> Column:
            start = begin + _sum(F.slice(chunk, F.lit(1), nth)) + piece["skipped"]
            return F.struct(start.alias("start"), (start + piece["length"]).alias("end"), *[piece[c].alias(c) for c in ("value", "before", "after")])

        return F.transform(chunk, place)

    def joined(chunks: Column) -> Column:
        begins = F.aggregate(chunks, F.array(F.lit(0)), lambda done, c: F.concat(done, F.array(F.element_at(done, -1) + _sum(c))))
        return F.flatten(F.zip_with(chunks, F.slice(begins, F.lit(1), F.size(chunks)), placed))

    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")
    return F.when(F.size(matches) > 0, _let(chunks, joined)).otherwise(none)  # most texts hold no match of most kinds


def _spans(docs: DataFrame, patterns: dict[str, str], prefix: str) -> DataFrame:
    """``docs`` with a column of located matches for each kind."""
    found = docs.withColumns({f"{prefix}{k}": F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in patterns.items()})
    return found.withColumns({f"{prefix}{k}": _located(F.col("text"), F.col(f"{prefix}{k}"), p) for k, p in patterns.items()})


def _valid_spans(kind: str) -> Column:
    """(start, kind, end) of the matches that pass the checks of their kind."""
    def short(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"))

    return F.transform(F.filter(f"b_{kind}", lambda s: _valid(kind, s["value"])), short)


def _described(kind: str, span: Column) -> Column:
    """A candidate with the votes of the labelers and its features, as one pattern string."""
    before, after, value = span["before"], span["after"], span["value"]
    shape = {"phone": r"^(?:\([0-9]{3}\) ?|[0-9]{3}([ .-]))[0-9]{3}[ .-][0-9]{4}$", "email": r"[\[(](?:dot|DOT)[\])]|\.",
             "ip": "[0-9]"}[kind]
    votes = [value.rlike(shape), value.rlike(GAZETTEER[kind]), before.rlike(CUES)]
    features = [F.lit(kind), before.rlike(COUNTER_CUES).cast("int"), votes[1].cast("int"), votes[2].cast("int"), before.rlike(r"\s$").cast("int"), after.rlike(r"^[\s.,;]?$").cast("int"),
                value.contains("(").cast("int"), F.length(value).cast("string")]
    return F.struct(F.lit(KINDS.index(kind)).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                    F.concat_ws("|", *[v.cast("int").cast("string") for v in votes]).alias("votes"),
                    F.concat_ws("|", *[f.cast("string") for f in features]).alias("features"))


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, base, candidates) for every row; a null text counts as empty.

    ``base`` holds (start, kind, end) of the spans that follow the fixed rules,
    ``candidates`` the other spellings that no base span overlaps, and ``covered`` those
    that one does, which show the labelers what real cases look like.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    rows = _spans(_spans(rows, PATTERNS, "b_"), CANDIDATES, "c_")
    base = [_valid_spans(kind) for kind in KINDS]
    others = [F.transform(f"c_{kind}", partial(_described, kind)) for kind in CANDIDATES]
    found = rows.select("doc_id", F.array_sort(F.concat(*base)).alias("base"), F.concat(*others).alias("others"))

    def overlaps(c: Column) -> Column:
        return F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))

    return found.select("doc_id", "base", F.filter("others", lambda c: ~overlaps(c)).alias("candidates"),
                        F.filter("others", overlaps).alias("covered"))


def estimate(counts: dict[tuple[int, ...], float], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Belief that a candidate with each vote pattern is real, by expectation maximisation.

    Starts from the share of labelers in favour.  Each round re-estimates how often every
    labeler votes for real and for other candidates, then the beliefs.  Counts are
    smoothed, so a labeler that always votes alike stays uninformative.
    """
    belief = {v: (sum(v) + 0.5) / (len(v) + 1) for v in counts}
    anchors = 1 + ANCHOR_SHARE * sum(counts.values())
    for _ in range(rounds):
        accepted = sum(n * belief[v] for v, n in counts.items())
        real, other = accepted + anchors, sum(counts.values()) - accepted + anchors
        yes = [anchors + sum(n * belief[v] for v, n in counts.items() if v[k]) for k in range(len(VOTES))]
        no = [sum(n * (1 - belief[v]) for v, n in counts.items() if v[k]) for k in range(len(VOTES))]
        for v in counts:
            p, q = real + 1, other + 1
            for k, vote in enumerate(v):
                a, b = (yes[k] + 1) / (real + 2), (no[k] + 1) / (other + 2)
                p, q = p * (a if vote else 1 - a), q * (b if vote else 1 - b)
            belief[v] = p / (p + q)
    return belief


def accepted_features(patterns: list[tuple[str, str, int]], threshold: float = 0.5) -> list[str]:
    """Feature patterns that the naive Bayes span classifier takes for personal data.

    ``patterns`` holds (votes, features, count) rows.  Candidates announced as something else are
    counter-examples whatever the labelers say, and are never accepted.
    """
    def counter_example(features: str) -> bool:
        return features.split("|")[1] == "1"

    counts: dict[tuple[int, ...], float] = defaultdict(float)
    for votes, features, n in patterns:
        if not counter_example(features):
            counts[tuple(map(int, votes.split("|")))] += n
    belief = estimate(counts)
    total, seen = [1.0, 1.0], defaultdict(lambda: [1.0, 1.0])
    for votes, features, n in patterns:
        p = 0.0 if counter_example(features) else belief[tuple(map(int, votes.split("|")))]
        for place, value in enumerate(features.split("|")):
            seen[place, value][0] += n * p
            seen[place, value][1] += n * (1 - p)
        total = [total[0] + n * p, total[1] + n * (1 - p)]

    def odds(features: str) -> float:
        parts = [seen[x] for x in enumerate(features.split("|"))]
        return reduce(lambda o, s: o * (s[0] / total[0]) / (s[1] / total[1]), parts, total[0] / total[1])

    return sorted({f for _, f, _ in patterns if not counter_example(f) and odds(f) > threshold / (1 - threshold)})


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, base, added): arrays of (start, kind, end), kinds numbered as in ``KINDS``."""
    found = checkpointed(find_spans(docs, id_col, text_col))
    seen = found.select(F.explode(F.concat("candidates", "covered")).alias("c"))
    patterns = seen.groupBy("c.votes", "c.features").agg(F.count("*").alias("n")).collect()  # a few hundred at most
    accepted = accepted_features([tuple(r) for r in patterns])
    added = F.transform(F.filter("candidates", lambda c: c["features"].isin(accepted)),
                        lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")))
    return found.select("doc_id", "base", added.alias("added"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"),
                                                                 s["end"].cast("string"))), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Count and locate the personal data in every document."""
    found = personal_data(read_table(spark, root, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(kinds).cast("bigint") - F.size(F.array_remove(kinds, no)) for no in range(len(KINDS))]
    counts = [n.alias(f"n_{kind}") for n, kind in zip(counts, KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("base", "added"))).alias("spans"))
