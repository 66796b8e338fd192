"""Secret scan: fixed patterns, plus strings that pass a battery of randomness tests.

Long unbroken strings outside the patterns' matches are read in the smallest
encoding that holds them (hexadecimal, base32 or base64).  Two tests are
combined into the chance that ordinary writing of the same length looks so
random: chi-squared uniformity over that alphabet, and the number of runs of
small letters, capitals and digits.  Strings whose runs above and below the
mean or serial correlation are not those of random symbols drop out.  The
Benjamini-Hochberg rule then decides,
for each encoding and length class over the whole corpus, how small the chance
must be for at most a stated share of false finds.  It counts each string once,
so a path that millions of texts repeat does not hide the keys of its length.

Short keys are missed at times.  Of random strings among as many others, all
with 32 upper-case hexadecimal symbols were found, nine in ten with 20 base64
symbols, and seven in ten with 24 base32 symbols.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.operators.tables import unused_name
from larkspur.session import written

# (kind, pattern, shortest value): the value is group 2 for assignments, else the match.
ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_RUN = r"[0-9a-f]{32,}"
KINDS = ["assign", "access", "hex", "random"]

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
# Java looks symbols that are listed one by one up in a table, but tries ranges in turn, and this runs at every letter.
CANDIDATE = f"(?<![{ALPHABET}_-])[{ALPHABET}_-]{{20,}}"
# The sign in each assignment, right behind one of the names or behind many spaces.  Texts have far fewer signs than
# letters at which a name may start, so texts without an assignment are told quickly.
ASSIGNMENT_SIGN = r"""[:=](?<=(?i:password|passwd|secret|token|api_?key)["']?\x20{0,30}[:=]|\x20{31}[:=])"""
_SPAN = "array<struct<start:int,end:int,kind:int>>"

# Chance that two letters of ordinary writing are the same (index of coincidence).
COINCIDENCE = 0.066
# Chance that a run of small letters, capitals or digits ends behind a symbol of ordinary writing,
# in both cases and in one.
RUN_END, RUN_END_ONE_CASE = 0.2, 0.1
# The start of a run.  A capital before small letters belongs to their run.
_RUN_START = "(?<=[a-z])(?=[A-Z0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[A-Z])(?=[0-9])"
# Strings are compared with others of their length class, this many symbols wide.
LENGTH_CLASS = 8
# Deviations from random runs and serial correlation that are tolerated (about 1 in 1000).
CRITICAL = 3.3
# Keeps the logarithm defined; doubles hold no much smaller chance.
_LEAST_P = 1e-300


def _lengths_to_spans(gaps: Column, hits: Column, kind: int) -> Column:
    """Spans from the lengths of what lies between matches and of the matches."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + pair["gap"]
        end = begin + pair["hit"]
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.array_append(acc["spans"], span).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits,
                       lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    return F.aggregate(pairs, start, step, lambda acc: acc["spans"])


def _spans(text: Column, pattern: str, kind: int, possible: Column | None = None) -> Column:
    """Start and end, in code points, of each match of ``pattern`` from left to right.

    ``possible`` must hold for each text with a match; the others are not searched.
    """
    possible = text.rlike(pattern) if possible is None else possible
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    hits = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.char_length)
    return (F.when(possible, _lengths_to_spans(gaps, hits, kind))
            .otherwise(F.array().cast(_SPAN)))


def _assignments(text: Column) -> Column:
    """Assignments whose value has at least eight characters."""
    values = F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(2))
    possible = text.rlike(ASSIGNMENT_SIGN)
    long_enough = F.zip_with(_spans(text, ASSIGNMENT, 0, possible), values, lambda s, v: F.when(F.length(v) >= 8, s))
    return F.when(possible, F.array_compact(long_enough)).otherwise(F.array().cast(_SPAN))


def _normal_tail(z: Column) -> Column:
    """Chance that a standard normal value lies below ``z`` (polynomial approximation)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    poly = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * poly
    return F.when(z < 0, tail).otherwise(1 - tail)


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _encoding(raw: Column) -> Column:
    """The string with its alphabet: base (number of symbols) and the symbols in order."""
    def of(base: int, order: str, shown: Column = raw) -> Column:
        return F.struct(F.lit(base).alias("base"), F.lit(order).alias("order"), shown.alias("shown"))

    return (F.when(raw.rlike("^[0-9]+$"), of(10, "0123456789"))
            .when(raw.rlike("^([0-9a-f]+|[0-9A-F]+)$"), of(16, "0123456789abcdef", F.lower(raw)))
            .when(raw.rlike("^[A-Z2-7]+$"), of(32, ALPHABET[:26] + "234567"))
            .otherwise(of(64, ALPHABET)))


def _randomness(x: Column) -> Column:
    """Chance that ordinary writing uses its symbols as evenly, and in as short runs, as this string."""
    n, base = F.length(x["shown"]).cast("double"), x["base"]
    squares = F.aggregate(F.split(x["order"], ""), F.lit(0.0), lambda a, c: a + F.pow(
        F.length(x["shown"]) - F.length(F.replace(x["shown"], c, F.lit(""))), F.lit(2.0)))
    excess = F.greatest(base * COINCIDENCE - 1, F.lit(0.9))
    evenness = (base * squares / n - n - (base - 1) - n * excess) / F.sqrt(2 * (base - 1) + 4 * n * excess)
    run_end = F.when(base == 64, RUN_END).otherwise(RUN_END_ONE_CASE)
    runs = ((n - 1) * run_end - F.regexp_count(x["shown"], F.lit(_RUN_START))) / F.sqrt(
        (n - 1) * run_end * (1 - run_end))
    return _let((evenness + runs) / math.sqrt(2), _normal_tail)


def _looks_random(x: Column) -> Column:
    """Neither runs above and below the mean nor serial correlation speak against random symbols."""
    values = F.transform(F.split(x["shown"], ""), lambda c: F.instr(x["order"], c).cast("double"))

    def centred(v: Column) -> Column:
        return _let(F.aggregate(v, F.lit(0.0), lambda a, y: a + y) / F.size(v),
                    lambda mean: F.transform(v, lambda y: y - mean))

    def judged(d: Column) -> Column:
        n = F.size(d).cast("double")
        pairs = F.zip_with(F.slice(d, 1, F.size(d) - 1), F.slice(d, 2, F.size(d) - 1), lambda a, b: F.struct(
            (a * b).alias("product"), F.when((a >= 0) != (b >= 0), 1.0).otherwise(0.0).alias("turn")))
        sums = F.aggregate(pairs, F.struct(F.lit(0.0).alias("product"), F.lit(0.0).alias("turns")),
                           lambda a, y: F.struct((a["product"] + y["product"]).alias("product"),
                                                 (a["turns"] + y["turn"]).alias("turns")))
        spread = F.aggregate(d, F.lit(0.0), lambda a, y: a + y * y)
        above = F.size(F.filter(d, lambda y: y >= 0)).cast("double")
        return _let(F.struct(sums.alias("s"), spread.alias("spread"), (2 * above * (n - above) / n).alias("turns")),
                    lambda y: (y["spread"] > 0)
                    & (F.abs(y["s"]["product"]) * F.sqrt(n) < CRITICAL * y["spread"])
                    & (F.abs(y["s"]["turns"] - y["turns"]) < CRITICAL * F.sqrt(F.greatest(
                        y["turns"] * (y["turns"] - 1) / (n - 1), F.lit(0.1)))))

    return _let(_let(values, centred), judged)


def _tested(span: Column, text: Column) -> Column:
    """A candidate with its class, the step of -4 log10(p) that its chance falls in, and a hash of its symbols."""
    raw = F.translate(F.substring(text, span["start"] + 1, span["end"] - span["start"]), "-_", "+/")

    def judged(x: Column) -> Column:
        p = F.when((x["base"] > 10) & _looks_random(x), _randomness(x)).otherwise(1.0)
        step = F.floor(-4 * F.log10(F.greatest(p, F.lit(_LEAST_P)))).cast("int")
        group = x["base"] * 1000 + F.least(F.floor(F.length(x["shown"]) / LENGTH_CLASS), F.lit(40))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), F.lit(3).alias("kind"),
                        group.cast("int").alias("group"), step.alias("step"), F.xxhash64(x["shown"]).alias("value"))

    return _let(_let(raw, _encoding), judged)


def _with_spans(docs: DataFrame, text_col: str, names: list[str]) -> DataFrame:
    """Add columns ``names``: the text, its long strings, its pattern matches, and the tested candidates apart from them."""
    text, long, base = (F.col(name) for name in names[:3])
    none = F.array().cast(_SPAN)
    # A run of hexadecimal symbols is part of a long string.
    found = docs.withColumn(names[0], F.coalesce(F.col(text_col), F.lit(""))).withColumn(
        names[1], _spans(text, CANDIDATE, 3)).withColumn(
        names[2], F.concat(_assignments(text), _spans(text, ACCESS_KEY, 1),
                           _spans(text, HEX_RUN, 2, F.size(long) > 0)))
    free = F.filter(long, lambda c: ~F.exists(
        base, lambda b: (b["start"] < c["end"]) & (b["end"] > c["start"])))
    return found.withColumn(names[3], F.transform(F.when(F.size(base) >= 0, free).otherwise(none),
                                                  lambda c: _tested(c, text)))


def accepted_steps(candidates: DataFrame, false_share: float) -> dict[int, int]:
    """The smallest step of -4 log10(p) to accept in each class.

    ``candidates`` has a row for each occurrence of a string: group, step,
    value.  Equal values count once.  Only counts for each class and step are
    gathered, a table whose size has a fixed bound.
    """
    counts: dict[int, dict[int, int]] = {}
    for row in candidates.groupBy("group", "step").agg(F.count_distinct("value").alias("strings")).collect():
        counts.setdefault(row["group"], {})[row["step"]] = row["strings"]
    accepted = {}
    for group, by_step in counts.items():
        total, found = sum(by_step.values()), 0
        for step in sorted(by_step.keys() - {0}, reverse=True):
            found += by_step[step]
            if total * 10 ** (-step / 4) <= false_share * found:
                accepted[group] = step
    return accepted


def find_secrets(docs: DataFrame, out_col: str = "secrets", false_share: float = 0.01,
                 text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``out_col``: the spans of secrets in each text, by start, then kind.

    A span is (start, end, kind): code points, end exclusive, and a position
    in ``KINDS``.  Null and empty texts have none.  All columns stay, one of
    the name ``out_col`` is replaced; repeated rows get the same spans.

    Which candidates are secrets shows only when all texts have been searched.
    Without ``keep_text`` the result lacks the texts, and what was found in
    them is written meanwhile, so that they are searched once, not twice.
    """
    names = [unused_name([*docs.columns, out_col], name) for name in ("_text", "_long", "_base", "_tested")]
    if keep_text:
        searched = _with_spans(docs, text_col, names)
        tested = _with_spans(docs.select(text_col).filter(F.col(text_col).rlike(CANDIDATE)), text_col, names)
    else:
        searched = tested = written(docs.sparkSession, _with_spans(docs, text_col, names).drop(
            text_col, *names[:2]), "secret-candidates")
    # A plain explode would have Spark search every text once more, to leave out those without candidates.
    candidates = tested.select(F.explode_outer(names[3]).alias("c")).filter("c IS NOT NULL")
    accepted = accepted_steps(candidates.select("c.group", "c.step", "c.value"), false_share)
    limits = F.create_map(*[F.lit(x) for pair in (accepted or {0: 0}).items() for x in pair])
    more = F.transform(
        F.filter(names[3], lambda c: c["step"] >= F.try_element_at(limits, c["group"])),
        lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), c["kind"].alias("kind")))

    def by_place(a: Column, b: Column) -> Column:
        return F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"])

    return searched.withColumn(out_col, F.array_sort(F.concat(names[2], more), by_place)).drop(*names)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span, or group of overlapping spans, replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        new = s["start"] >= acc["at"]
        between = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(new, F.concat(acc["out"], between, F.lit(mark))).otherwise(acc["out"]).alias("out"))

    rest = F.aggregate(spans, start, step, lambda acc: F.concat(
        acc["out"], F.substring(text, acc["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
