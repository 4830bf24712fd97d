"""Secrets in texts: known forms, and tokens that look random.

Known forms are found by patterns.  Any other long token is asked how surprising
it would be as a structured one: a path, a name, a number or words of some
language.  Three traits count together: how common its characters are in
writing, how often small letters, capitals, digits and marks take turns, and
whether neighbours repeat earlier ones or follow each other in the alphabet.
Their chances multiply to that of the token, which is compared with the chance of
drawing it evenly from the alphabet that it seems to use.  The most surprising part
decides, so a key is also found behind a path or a name.

That part then takes three tests of randomness in its own encoding (hexadecimal,
letters of one case with digits, or base 64): a chi-squared test of how evenly it
uses the alphabet, a runs test, and one of the correlation of neighbours.  Together
they give the chance that a random string looks as uneven, by which the ratio is
multiplied.  A random key loses next to nothing, an orderly string all it had.

A structured token reaches a ratio of r with a chance of at most 1 / r for each
place where such a part may start, and no test can raise it.  The Benjamini-Hochberg rule, applied to these
chances over the tokens of the whole corpus by class of length, keeps the share of
false finds at ``FALSE_SHARE``.

Everything is DataFrame work in one pass over the texts; after it only spans are
stored and counted.  Defined results: a null text counts as empty; repeated rows
are scanned row by row; texts without finds have an empty list.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.common import stored

#: Kind, pattern, group whose length counts, and the least length.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    # a shorter run can't hide a longer one, so the least length may stand in the pattern
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
RANDOM = "random"
FALSE_SHARE = 0.05
#: Least lengths of the classes within which finds are controlled.
LENGTH_CLASSES = (20, 32, 48)
#: Chances are kept as negative logarithms in steps of a hundredth, so they are exact to one per cent.
STEPS = 100
#: From here on a token is a find in any corpus (a chance of e^-100).
MOST_STEPS = 100 * STEPS

DIGITS, UPPER, LOWER, MARKS = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "+/_=-"
#: Per cent of each letter from a to z in English text; a fifth of evenly used letters is added for other languages and short forms.
LETTER_SHARES = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.15, 2.0, 0.07)
EVEN_SHARE = 0.2
#: Chance of a small letter, capital, digit or mark after each of these in structured tokens.
TURNS = ((0.80, 0.08, 0.04, 0.08), (0.55, 0.35, 0.04, 0.06), (0.07, 0.05, 0.70, 0.18), (0.50, 0.18, 0.22, 0.10))
#: Chance that a pair of neighbours was there before, and that the second is the next character of the alphabet.
REPEAT = 0.05
#: The alphabets in order of value; the first 16 characters of the first are those of hexadecimal numbers.
ONE_CASE, BASE_64 = DIGITS + LOWER, UPPER + LOWER + DIGITS + "+/"
#: Correlation of the runs test and the serial one on random strings: both look at neighbours.
SHARED = 0.75


def _once(value: Column, use) -> Column:
    """``use`` of a value that is computed only once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, pattern: str, group: int, least: int) -> Column:
    """(start, end, value) of each match, in code points."""
    def placed(found: Column) -> Column:
        def step(done: Column, pair: Column) -> Column:
            start = done["at"] + F.length(pair["before"])
            end = start + F.length(pair["match"])
            return F.struct(end.alias("at"), F.array_append(done["spans"], F.struct(
                start.alias("start"), end.alias("end"), pair["match"].alias("value"), pair["size"].alias("size"))).alias("spans"))

        sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found, lambda x: F.length(x))
        pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("before"), found.alias("match"), sizes.alias("size"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(none_type).alias("spans"))
        return F.aggregate(pairs, start, step)["spans"]

    none_type = "array<struct<start:int,end:int,value:string,size:int>>"
    found = _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                  lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(F.array().cast(none_type)))
    return F.filter(found, lambda s: s["size"] >= least)


def _by_code(values: dict[str, float]) -> Column:
    """The values at the ASCII codes of their characters."""
    return F.lit([values.get(chr(k), 0.0) for k in range(128)])


def looks_random(chars: Column) -> Column:
    """Logarithm of the chance that a random string is as uneven as ``chars``, by all three tests together."""
    part = F.array_join(chars, "")
    size = F.when(part.rlike("^[0-9a-f]+$"), 16).when(part.rlike("^[0-9a-z]+$"), len(ONE_CASE)).otherwise(len(BASE_64))
    one_case, base_64 = ({c: float(k) for k, c in enumerate(alphabet)} for alphabet in (ONE_CASE, BASE_64))
    base_64 |= {"-": 62.0, "_": 63.0, "=": 63.0}

    def tested(case: Column) -> Column:
        size, n = case["size"], F.size(case["values"])
        middle, deviation = (size - 1) / 2, F.sqrt((size * size - 1) / 12)

        def neighbours(measure) -> Column:
            """Normal with variance 1 for random strings."""
            first, second = F.slice(case["values"], F.lit(1), n - 1), F.slice(case["values"], F.lit(2), n - 1)
            return F.aggregate(F.zip_with(first, second, lambda a, b: measure(a) * measure(b)), F.lit(0.0), lambda x, y: x + y) / F.sqrt(n - 1)

        thirds = [F.ceil(size * k / 3) for k in range(4)]
        uneven = -n  # chi-squared of the thirds of the alphabet, with two degrees of freedom
        for low, high in zip(thirds, thirds[1:], strict=False):
            found = F.size(F.filter(F.transform(case["values"], lambda v: (v >= low) & (v < high)), lambda x: x))
            uneven = uneven + found * found * size / (n * (high - low))
        # the sum over equal halves of the alphabet counts its runs
        runs, serial = neighbours(lambda v: F.signum(v - middle)), neighbours(lambda v: (v - middle) / deviation)
        return _once((uneven + (runs * runs - 2 * SHARED * runs * serial + serial * serial) / (1 - SHARED ** 2)) / 2,
                     lambda half: F.log1p(half) - half)  # chi-squared with four degrees of freedom

    codes = F.when(size < len(BASE_64), _by_code(one_case)).otherwise(_by_code(base_64))
    values = _once(codes, lambda codes: F.transform(chars, lambda c: F.get(codes, F.ascii(c))))
    return _once(F.struct(size.alias("size"), values.alias("values")), tested)


def surprise(token: Column) -> Column:
    """Negative logarithm, in steps, of the chance that a structured token looks as random as ``token`` does."""
    letters = [(1 - EVEN_SHARE) * share / sum(LETTER_SHARES) + EVEN_SHARE / 26 for share in LETTER_SHARES]
    shares = dict(zip(LOWER + UPPER, letters * 2, strict=True)) | {c: 1 / len(group) for group in (DIGITS, MARKS) for c in group}
    log_shares = _by_code({c: math.log(share) for c, share in shares.items()})
    group = _by_code({c: k for k, members in enumerate((LOWER, UPPER, DIGITS, MARKS)) for c in members})
    turns = F.lit([math.log((1 - 2 * REPEAT) * x) for row in TURNS for x in row])
    bare = F.rtrim(token, F.lit("="))
    drawn = (F.when(bare.rlike("^([0-9a-f]+|[0-9A-F]+)$"), math.log(16))
             .when(bare.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), math.log(36)).otherwise(math.log(64)))

    def measured(case: Column) -> Column:
        def gain(pair: Column, k: Column) -> Column:
            a, b = F.ascii(pair), F.ascii(F.substring(pair, 2, 1))
            turn = F.get(turns, (F.get(group, a) * len(TURNS) + F.get(group, b)).cast("int"))
            expected = F.when((F.instr(case["bare"], pair) <= k) | (b == a + 1), math.log(REPEAT))
            return -case["drawn"] - F.greatest(turn + F.get(log_shares, b), expected)  # greatest passes over nulls

        def part(done: Column, x: Column) -> Column:
            now = done["now"] + x
            better = now > done["most"]
            return F.struct(
                F.greatest(now, F.lit(0.0)).alias("now"), F.when(now > 0, done["start"]).otherwise(done["at"] + 1).alias("start"),
                (done["at"] + 1).alias("at"), F.greatest(done["most"], now).alias("most"),
                F.when(better, done["start"]).otherwise(done["first"]).alias("first"), F.when(better, done["at"]).otherwise(done["last"]).alias("last"))

        def steps(best: Column) -> Column:
            # any place may start the part, and one of three alphabets was chosen
            odds = best["most"] - F.log(3.0 * size)
            tested = odds + looks_random(F.slice(case["chars"], best["first"], best["last"] - best["first"] + 2))
            return F.when(odds > 0, F.greatest(F.least(F.floor(STEPS * tested), F.lit(MOST_STEPS)), F.lit(0)).cast("int")).otherwise(F.lit(0))

        size = F.size(case["chars"])
        pairs = F.zip_with(F.slice(case["chars"], F.lit(1), size - 1), F.slice(case["chars"], F.lit(2), size - 1), lambda a, b: F.concat(a, b))
        begin = F.struct(F.lit(0.0).alias("now"), F.lit(1).alias("start"), F.lit(1).alias("at"), F.lit(0.0).alias("most"),
                         F.lit(1).alias("first"), F.lit(1).alias("last"))
        return _once(F.aggregate(F.transform(pairs, gain), begin, part), steps)

    plain = F.when(bare.rlike("[a-z]"), bare).otherwise(F.lower(bare))  # words all in capitals are as usual as small ones
    case = F.struct(plain.alias("bare"), drawn.alias("drawn"), F.filter(F.split(plain, ""), lambda x: x != "").alias("chars"))
    return F.when((F.length(bare) >= LENGTH_CLASSES[0]) & ~bare.rlike("^[0-9]+$"), _once(case, measured)).otherwise(F.lit(0))


def _length_class(size: Column) -> Column:
    return sum(((size >= n).cast("int") for n in LENGTH_CLASSES), F.lit(0))


def find_secrets(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``secret_spans``: (start, order, kind, end) by start, then kind.

    Starts and ends count code points, ends are exclusive, and a random token
    that overlaps a known form isn't reported again.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    scanned = documents.select(*(F.col(c).alias(f"_{k}") for k, c in enumerate(keep)), body.alias("_text"))
    known = F.concat(*(F.transform(_matches(F.col("_text"), pattern, group, least), lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end")))
        for order, (kind, pattern, group, least) in enumerate(KINDS)))
    tokens = F.transform(_matches(F.col("_text"), TOKEN, 0, LENGTH_CLASSES[0]), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), _length_class(s["size"]).alias("class"),
        surprise(s["value"]).alias("surprise")))
    names = [f"_{k}" for k in range(len(keep))]
    scanned = scanned.select(*names, F.sort_array(known).alias("_known"), tokens.alias("_tokens"))
    new = F.filter("_tokens", lambda t: ~F.exists("_known", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    scanned = stored(scanned.withColumn("_tokens", new), "secret_spans")

    limits = _limits(scanned.select(F.explode("_tokens").alias("t")).select("t.class", "t.surprise"))
    random = F.filter("_tokens", lambda t: t["surprise"] >= F.coalesce(F.get("_limits", t["class"]), F.lit(MOST_STEPS + 1)))
    random = F.transform(random, lambda t: F.struct(t["start"], F.lit(len(KINDS)).alias("order"), F.lit(RANDOM).alias("kind"), t["end"]))
    return scanned.join(F.broadcast(limits)).select(  # the limits are a single row
        *(F.col(n).alias(c) for n, c in zip(names, keep, strict=True)), F.sort_array(F.concat("_known", random)).alias("secret_spans"))


def _limits(tokens: DataFrame) -> DataFrame:
    """One row: for each class of length the least surprise, in steps, that is still a find."""
    steps = tokens.groupBy("class", "surprise").agg(F.count("*").alias("n"))  # at most MOST_STEPS + 1 rows a class
    ranked = steps.select("class", "surprise", F.sum("n").over(Window.partitionBy("class").orderBy(F.desc("surprise"))).alias("rank"),
                          F.sum("n").over(Window.partitionBy("class")).alias("all"))
    passed = ranked.where(F.exp(-F.col("surprise") / STEPS) <= FALSE_SHARE * F.col("rank") / F.col("all"))
    return passed.agg(F.array(*(F.min(F.when(F.col("class") == k, F.col("surprise"))) for k in range(len(LENGTH_CLASSES) + 1))).alias("_limits"))


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    kind = "array<struct<start:int,end:int>>"

    def merge(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.concat(F.slice(done, F.lit(1), F.size(done) - 1),
                          F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))))
        return F.when(F.size(done) == 0, F.array(F.struct(s["start"], s["end"])).cast(kind)).when(
            s["start"] < last["end"], joined.cast(kind)).otherwise(F.concat(done, F.array(F.struct(s["start"], s["end"]))).cast(kind))

    def pieces(merged: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(merged, lambda s: s["end"]))
        ends = F.concat(F.transform(merged, lambda s: s["start"]), F.array(F.length(text)))
        return F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(text, a + 1, b - a)), mark)

    return F.when(F.size(spans) > 0, _once(F.aggregate(spans, F.array().cast(kind), merge), pieces)).otherwise(text)
