"""Secrets in texts: known forms, and strings that look drawn at random.

Passwords after a keyword, access keys and long hexadecimal strings are found
by pattern.  Other long strings get the alphabet of the encoding that they seem
to have and three tests against uniform draws from it: chi-squared over the
alphabet, runs above and below its middle, and serial correlation.  Those that
pass all three are held against ordinary writing, which repeats characters more
often; the longer the string, the surer the difference.  Of all strings in the
corpus together only so many are reported that an expected share of at most
``FALSE_SHARE`` is false.

Everything runs as DataFrame expressions.  Spans count code points, ends
exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from latentspark.session import work_dir

ASSIGNED = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
            r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEXADECIMAL = r"[0-9a-f]{16,}"
ENCODED = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Alphabets by what a string in them looks like; the first that fits counts.
ALPHABETS = {r"^[0-9A-F]+$": DIGITS + "ABCDEF",
             r"^[A-Z2-7]+$": UPPER + "234567",
             r"^[A-Z0-9]+$": UPPER + DIGITS,
             r"^(?=.*[0-9])[a-z2-7]+$": LOWER + "234567",
             r"^(?=.*[0-9])[a-z0-9]+$": LOWER + DIGITS,
             r"^(?=.*[A-Z])(?=.*[a-z])[A-Za-z]+$": UPPER + LOWER,
             r"^(?=.*[A-Z])(?=.*[a-z]).+$": UPPER + LOWER + DIGITS + "+/-_"}
NORMAL_LIMIT = 2.93  # two-sided 0.01, shared by three tests
FALSE_SHARE = 0.05
# The chance that two, and that three, letters of ordinary writing are the same.
SAME_TWO, SAME_THREE = 0.065, 0.0055
SPAN = "struct<start: int, kind: int, end: int>"
BLOCK = 256  # items that a scan gathers at a time


def scan(items: Column, start: Column, step, kind: str) -> Column:
    """The results of ``step(state, item) -> (next state, result)`` along an array.

    Results of the type ``kind`` are gathered in blocks, since an array is copied
    whenever something is added to it.
    """
    def add(done, item):
        state, result = step(done["state"], item)
        return F.struct(state.alias("state"), F.concat(done["told"], F.array(result)).alias("told"))

    def add_block(done, block):
        first = F.struct(done["state"].alias("state"), F.array().cast(f"array<{kind}>").alias("told"))
        return F.transform(F.array(F.aggregate(block, first, add)), lambda r: F.struct(
            r["state"].alias("state"), F.concat(done["told"], F.array(r["told"])).alias("told")))[0]

    def all_blocks(whole):
        at = F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / BLOCK).cast("int"))
        blocks = F.transform(at, lambda i: F.slice(whole, i * BLOCK + 1, F.lit(BLOCK)))
        first = F.struct(start.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("told"))
        return F.when(F.size(whole) > 0, F.flatten(F.aggregate(blocks, first, add_block)["told"])).otherwise(
            F.array().cast(f"array<{kind}>"))

    # Arrays of one, here and above, hold what is used more than once, so that it is computed once.
    return F.transform(F.array(items), all_blocks)[0]


def match_spans(text: Column, pattern: str, kind: int, value_group: int = 0,
                least: int = 1) -> Column:
    """Spans of the matches whose value has ``least`` characters or more."""
    gaps = F.split(text, pattern, -1)
    sizes = [F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(g)), F.length)
             for g in (0, value_group)]
    steps = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), sizes[0].alias("size"),
                         sizes[1].alias("value"))

    def place(at, match):
        start = at + match["gap"]
        end = start + F.coalesce(match["size"], F.lit(0))
        return end, F.when(match["value"] >= least, F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))

    return F.when(F.size(gaps) > 1, F.filter(
        scan(steps, F.lit(0), place, SPAN), lambda s: s.isNotNull())).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def free_strings(text: Column, encoded: Column, base: Column) -> Column:
    """(start, kind, end, value) of the ``encoded`` spans that share no character with ``base``."""
    def told(span, value, taken):
        return F.struct(span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"),
                        value.alias("value"), taken.alias("taken"))

    values = F.regexp_extract_all(text, F.lit(ENCODED), F.lit(0))
    spans = F.array_sort(F.concat(
        F.transform(base, lambda s: told(s, F.lit(None).cast("string"), F.lit(False))),
        F.zip_with(encoded, values, lambda s, value: told(s, value, F.lit(False)))))
    is_base = lambda s: s["kind"] < KINDS.index("random")
    kind = "struct<start: int, kind: int, end: int, value: string, taken: boolean>"
    # Forwards the end of the base spans so far is known, backwards the start of the next one.
    spans = scan(spans, F.lit(0), lambda end, s: (
        F.when(is_base(s), F.greatest(end, s["end"])).otherwise(end),
        told(s, s["value"], end > s["start"])), kind)
    spans = scan(F.reverse(spans), F.lit(2 ** 31 - 1), lambda start, s: (
        F.when(is_base(s), s["start"]).otherwise(start),
        told(s, s["value"], s["taken"] | (start < s["end"]))), kind)
    return F.when(F.size(encoded) > 0, F.reverse(F.filter(
        spans, lambda s: ~is_base(s) & ~s["taken"]))).otherwise(F.array().cast(f"array<{kind}>"))


def writing_chance(value: Column) -> Column:
    """How likely ordinary writing is to repeat as few characters; null if not random."""
    alphabet = F.coalesce(*[F.when(value.rlike(p), F.lit(a)) for p, a in ALPHABETS.items()])
    shaped = F.array(F.struct(value.alias("value"), alphabet.alias("alphabet")))
    coded = F.transform(shaped, lambda s: F.struct(
        F.transform(F.split(s["value"], ""), lambda c: F.position(c, s["alphabet"])).alias("codes"),
        F.length(s["value"]).cast("double").alias("n"),
        F.length(s["alphabet"]).cast("double").alias("m")))

    def count(s):
        middle, spread = (s["m"] + 1) / 2, (s["m"] * s["m"] - 1) / 12
        after = F.slice(s["codes"], F.lit(2), F.size(s["codes"]))
        before = F.slice(s["codes"], F.lit(1), F.size(s["codes"]) - 1)
        turns = F.zip_with(before, after, lambda a, b: ((a > middle) != (b > middle)).cast("double"))
        products = F.zip_with(before, after, lambda a, b: (a - middle) * (b - middle) / spread)
        squares = F.transform(F.array_distinct(s["codes"]), lambda c: F.pow(
            F.size(F.filter(s["codes"], lambda x: x == c)).cast("double"), F.lit(2.0)))
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        return F.struct(
            s["n"].alias("n"), s["m"].alias("m"), total(squares).alias("squares"),
            total(turns).alias("turns"), total(products).alias("products"))

    def judge(s):
        n, m, free = s["n"], s["m"], s["m"] - 1
        chi = m / n * s["squares"] - n
        uneven = (F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        runs = (s["turns"] - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = s["products"] / F.sqrt(n - 1)
        pairs = n * (n - 1) / 2
        usual = F.sqrt(pairs * SAME_TWO * (1 - SAME_TWO)
                       + n * (n - 1) * (n - 2) * (SAME_THREE - SAME_TWO ** 2))
        z = ((s["squares"] - n) / 2 - pairs * SAME_TWO) / usual
        chance = 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z * z * z))  # the normal distribution
        return F.when((uneven <= NORMAL_LIMIT) & (F.abs(runs) <= NORMAL_LIMIT)
                      & (F.abs(serial) <= NORMAL_LIMIT), chance)

    return F.transform(F.transform(coded, count), judge)[0]


def _accepted_chance(rows: DataFrame) -> float:
    """The largest chance to accept, by the Benjamini-Hochberg rule over the whole corpus."""
    chance = F.col("random.chance")  # null for strings that don't look random
    level = F.when(chance.isNotNull(), F.floor(-10 * F.log10(F.greatest(chance, F.lit(1e-40)))))
    tested = rows.select(F.explode("random").alias("random"))
    counts = {r["level"]: r["count"] for r in  # at most 401 levels and one for null
              tested.groupBy(level.alias("level")).count().collect()}
    total, seen, accepted = sum(counts.values()), 0, 0.0
    for at in sorted((k for k in counts if k is not None), reverse=True):
        seen += counts[at]
        if 10 ** (-at / 10) * total / seen <= FALSE_SHARE:
            accepted = 10 ** (-at / 10)
    return accepted


def _told(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, n_random, base_sha256, spans) of each (doc_id, text).

    ``spans`` lists kind:start:end by start; random strings inside another
    secret are left out.  A null text counts as empty and has no spans.
    """
    text = F.col("text")
    base = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", match_spans(text, ASSIGNED, 0, 2, 12).alias("assign"),
        match_spans(text, ACCESS_KEY, 1).alias("access"),
        match_spans(text, HEXADECIMAL, 2).alias("hex"),
        match_spans(text, ENCODED, 3).alias("encoded"))
    base = base.withColumn("base", F.array_sort(F.concat("assign", "access", "hex")))
    rows = base.withColumn("free", free_strings(text, F.col("encoded"), F.col("base"))).select(
        "doc_id", F.size("assign").cast("long").alias("n_assign"),
        F.size("access").cast("long").alias("n_access"), F.size("hex").cast("long").alias("n_hex"),
        "base", F.transform("free", lambda e: F.struct(
            F.struct(e["start"].alias("start"), e["kind"].alias("kind"), e["end"].alias("end")).alias("span"),
            writing_chance(e["value"]).alias("chance"))).alias("random"))
    path = f"{work_dir(docs.sparkSession, 'secrets')}/spans"
    rows.write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    accepted = _accepted_chance(rows)
    random = F.transform(F.filter("random", lambda r: r["chance"] <= accepted), lambda r: r["span"])
    return rows.withColumn("random", random).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.size("random").cast("long").alias("n_random"),
        F.sha2(_told(F.col("base")), 256).alias("base_sha256"),
        _told(F.array_sort(F.concat("base", "random"))).alias("spans"))
