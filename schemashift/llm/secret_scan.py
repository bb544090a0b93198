"""Secrets in documents: patterns of known forms, and strings that look random.

Known forms are found by pattern. Other long strings are scored by two Markov models of
character pairs, one of random strings and one of ordinary identifiers; a
string far likelier under the first is reported. The models are counted over all documents:
values found by pattern are the samples labelled random, other long strings with few digits those
labelled ordinary. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemashift.llm.quality_rules import bind
from schemashift.llm.tables import written

#: Kind, pattern, group that holds the secret, and its least length.
FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
LONG_STRING = r"[A-Za-z0-9+/_=-]{12,}"
IDENTIFIER = r"[A-Za-z0-9+/_=-]{8,}"
#: A string with more digits is no sample of an ordinary identifier.
MANY_DIGITS = r"[0-9].*[0-9].*[0-9].*[0-9]"
#: How much likelier a reported string is as a random one (natural logarithm), and by how many standard
#: deviations it exceeds what ordinary strings of its length reach.
LEAST_LOG_RATIO, DEVIATIONS = 15.0, 6.0

#: Matches located together.
BLOCK_MATCHES = 256

FIRST, LAST = 32, 126  # printable ASCII
CHARACTERS = LAST - FIRST + 1
SPAN = "array<struct<start:int,kind_order:int,end:int,kind:string,value:string>>"


def _spans(text: Column, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of a pattern's matches, leftmost first and without overlap, whose group is long enough.

    Spark's functions return what matches, not where; the lengths of the matches and of
    the texts between them give the places, in code points.
    """
    expression = F.lit(pattern)

    def located(found: Column) -> Column:
        between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
        values = found if group == 0 else F.regexp_extract_all(text, expression, F.lit(group))
        parts = F.arrays_zip(found.alias("found"), values.alias("value"), F.slice(between, 1, F.size(found)).alias("gap"))
        return bind(parts, spans)

    def spans(parts: Column) -> Column:
        def block(number: Column) -> Column:
            return F.slice(parts, number * BLOCK_MATCHES + 1, F.lit(BLOCK_MATCHES))

        def add(seen: Column, part: Column) -> Column:
            begin = seen["at"] + part["gap"]
            end = begin + F.length(part["found"])
            span = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"),
                            F.lit(kind).alias("kind"), part["value"].alias("value"))
            return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, F.concat(seen["spans"], F.array(span)))
                            .otherwise(seen["spans"]).alias("spans"))

        def of_block(begin: Column, number: Column) -> Column:
            return F.aggregate(block(number), F.struct(begin.alias("at"), F.array().cast(SPAN).alias("spans")), add)["spans"]

        # appending copies an array, so only short ones grow: those of a block, and the places where blocks begin
        numbers = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK_MATCHES).cast("int"))
        lengths = F.transform(numbers, lambda k: F.aggregate(block(k), F.lit(0), lambda n, part: n + part["gap"] + F.length(part["found"])))
        begins = F.aggregate(lengths, F.array(F.lit(0)), lambda seen, n: F.concat(seen, F.array(F.element_at(seen, -1) + n)))
        return F.flatten(F.transform(bind(begins, lambda b: F.slice(b, 1, F.size(b) - 1)), of_block))

    return bind(F.regexp_extract_all(text, expression, F.lit(0)),
                lambda found: F.when(F.size(found) == 0, F.array().cast(SPAN)).otherwise(located(found)))


def _pairs(string: Column) -> Column:
    """Numbers of a string's neighbouring character pairs."""
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c) - FIRST)
    return bind(codes, lambda c: F.transform(F.slice(c, 2, F.greatest(F.size(c) - 1, F.lit(0))),
                                             lambda code, i: F.get(c, i) * CHARACTERS + code))


def _model(samples: DataFrame) -> DataFrame:
    """``pair`` and its count over the strings in column ``value``."""
    return samples.select(F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("pair").count()


def log_ratios(random: DataFrame, ordinary: DataFrame) -> DataFrame:
    """One row: for every character pair, the logarithm of how much likelier it is in random strings (``_ratios``).

    ``_mean`` and ``_deviation`` tell how these logarithms spread over the pairs of ordinary strings.

    Half of the random model is uniform, for alphabets that the samples lack. Pairs that ordinary strings
    lack are judged by their second character alone. Tables without samples give a model too.
    """
    pairs = random.sparkSession.range(CHARACTERS * CHARACTERS).select(F.col("id").cast("int").alias("pair"))
    counted = (pairs.join(_model(random).withColumnRenamed("count", "r"), "pair", "left")
               .join(_model(ordinary).withColumnRenamed("count", "o"), "pair", "left").fillna(0, ["r", "o"])
               .select("pair", "r", "o", F.floor(F.col("pair") / CHARACTERS).alias("first"), (F.col("pair") % CHARACTERS).alias("second")))
    firsts = counted.groupBy("first").agg(F.sum("r").alias("all_r"), F.sum("o").alias("all_o"), F.sum(F.least("o", F.lit(1))).alias("distinct"))
    seconds = counted.groupBy("second").agg((F.sum("o") + 0.5).alias("alone"))
    everything = seconds.agg(F.sum("alone").alias("all"))
    random_one = ((F.col("r") + 0.5) / (F.col("all_r") + 0.5 * CHARACTERS) + 1 / 64) / 2
    # one occurrence of each pair doesn't count: it may come from a random string among the ordinary ones
    ordinary_one = (F.greatest(F.col("o") - 1, F.lit(0)) + (20 + F.col("distinct")) * F.col("alone") / F.col("all")) / (F.col("all_o") + 20)
    ratio = F.log(random_one / ordinary_one)
    rated = counted.join(firsts, "first").join(seconds, "second").crossJoin(everything).select("pair", "o", ratio.alias("ratio"))
    n = F.greatest(F.sum("o"), F.lit(1))
    mean = F.sum(F.col("o") * F.col("ratio")) / n
    return rated.agg(F.transform(F.sort_array(F.collect_list(F.struct("pair", "ratio"))), lambda p: p.ratio).alias("_ratios"), mean.alias("_mean"),
                     F.sqrt(F.greatest(F.sum(F.col("o") * F.col("ratio") ** 2) / n - mean ** 2, F.lit(0.0))).alias("_deviation"))


def with_secrets(docs: DataFrame, text: str = "text", carry: tuple[str, ...] | None = None) -> DataFrame:
    """Adds ``secrets`` to the columns ``carry`` (all, unless given) of every document.

    ``secrets`` is an array of (start, kind_order, end, kind, value) in order of start, in code points, end exclusive.
    Kind ``random`` is for strings that only the models find; where one
    holds a known form, the rest of it looks random too.
    A null or empty text has none.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(*(_spans(value, i, *form) for i, form in enumerate(FORMS)))
    long_ = F.filter(_spans(value, len(FORMS), "random", LONG_STRING, 0, 0), lambda s: s.value.rlike("[A-Za-z]"))  # others are numbers
    carried = [c for c in carry or docs.columns if c != "secrets"]
    found = written(docs.select(*carried, known.alias("_known"), long_.alias("_long")), "strings")
    random = found.select(F.explode("_known").alias("s")).select("s.value")
    ordinary = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(IDENTIFIER), F.lit(0))).alias("value"))
    ratios = written(log_ratios(random, ordinary.where(~F.col("value").rlike(MANY_DIGITS))), "ratios")

    def looks_random(span: Column) -> Column:
        known = F.filter("_known", lambda k: (k.start < span.end) & (span.start < k.end))

        def rest(near: Column) -> Column:
            """The pairs that no known form touches."""
            def apart(_: Column, i: Column) -> Column:
                return ~F.exists(near, lambda k: (k.start < span.start + i + 2) & (span.start + i < k.end))
            return F.when(F.size(near) == 0, _pairs(span.value)).otherwise(F.filter(_pairs(span.value), apart))

        def random(pairs: Column) -> Column:
            total = F.aggregate(pairs, F.lit(0.0), lambda seen, pair: seen + F.get("_ratios", pair))
            usual = F.col("_mean") * F.size(pairs) + DEVIATIONS * F.col("_deviation") * F.sqrt(F.size(pairs))
            return total >= F.greatest(F.lit(LEAST_LOG_RATIO), usual)
        return bind(bind(known, rest), random)

    secrets = F.when(F.size("_long") == 0, F.col("_known")).otherwise(F.concat("_known", F.filter("_long", looks_random)))
    # one row of CHARACTERS * CHARACTERS numbers
    return found.crossJoin(F.broadcast(ratios)).select(*carried, F.sort_array(secrets).alias("secrets"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with every run of overlapping spans replaced by ``mark``; null stays null."""
    def cut(seen: Column, span: Column) -> Column:
        before = F.when(span.start >= seen["at"], F.concat(F.substring(text, seen["at"] + 1, span.start - seen["at"]), F.lit(mark)))
        return F.struct(F.concat(seen["out"], F.coalesce(before, F.lit(""))).alias("out"), F.greatest(seen["at"], span.end).alias("at"))

    kept = F.aggregate(secrets, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), cut)
    return F.when(F.size(secrets) == 0, text).otherwise(
        bind(kept, lambda k: F.concat(k["out"], F.substring(text, k["at"] + 1, F.length(text)))))
