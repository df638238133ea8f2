"""Secret scans: credentials by pattern, and random strings by character model.

Three patterns find credentials of known form. Any other long token with a
letter is judged by two character Markov models, one of random strings and one
of ordinary identifiers. It is a secret when the log-likelihood ratio of the
two lies far above what held-out identifiers of its length reach. Both models
are bigram counts of a labelled sample: strings that the patterns found, and
the words around them.

Identifiers are made of words, so each word in them is read from its start:
signs (``docs-guide_index``) and a capital after a small letter (``docsGuide``)
begin a new one and tell nothing themselves.

Everything is a DataFrame expression; no Python runs on the executors.
Positions count code points, from 0, with an exclusive end. Null and empty
texts hold no secrets.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskdata.operators.reuse import materialize

#: Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "random")
#: Pattern, the group that must be long enough, and its least length.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Tokens that the models judge.
TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
SMALL, LETTERS, SIGNS = 26, 52, 63  # last small letter, last letter and first sign, as places in the alphabet
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
SPAN = "struct<start:int,end:int,kind:int>"


def _matches(text: Column, pattern: str, kind: int, keep: Column | None = None) -> Column:
    """Spans of all leftmost matches. ``keep``: an array that says which of them to keep."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    judged = F.arrays_zip(between.alias("gap"), found.alias("hit"), (keep if keep is not None else found).alias("keep"))

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.length(F.coalesce(item["hit"], F.lit("")))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"))
        wanted = item["hit"].isNotNull() & (item["keep"] if keep is not None else F.lit(True))
        spans = F.when(wanted, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(judged, empty, step)["spans"]).otherwise(F.array().cast(f"array<{SPAN}>"))


def pattern_spans(text: Column) -> dict[str, Column]:
    """Per kind, the spans of credentials of known form."""
    text = F.coalesce(text, F.lit(""))
    out = {}
    for kind, (pattern, group, least) in PATTERNS.items():
        enough = F.lit(least)
        long = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda v: F.length(v) >= enough)
        out[kind] = _matches(text, pattern, KINDS.index(kind), long)
    return out


def _codes(token: Column) -> Column:
    """Each character's place in the alphabet, from 1 (0: not in it)."""
    return F.transform(F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.position(c, F.lit(ALPHABET)))


def _pair(before: Column, code: Column) -> Column:
    """The place of a character pair in the models' tables; NULL for signs. ``before`` is 0 where a word begins."""
    begins = (before >= SIGNS) | ((before >= 1) & (before <= SMALL) & (code > SMALL) & (code <= LETTERS))
    return F.when(code < SIGNS, F.when(begins, 0).otherwise(before) * (len(ALPHABET) + 1) + code)


@dataclass(frozen=True)
class Models:
    """Log-likelihood ratio (random against ordinary) of every character pair, and what ordinary tokens reach."""

    ratios: tuple[float, ...]
    mean: float
    spread: float

    def score(self, token: Column) -> Column:
        table = F.split(F.lit(",".join(f"{r:.4f}" for r in self.ratios)), ",").cast("array<double>")

        def step(state: Column, code: Column) -> Column:
            ratio = F.coalesce(F.get(table, _pair(state["before"], code)), F.lit(0.0))
            return F.struct(code.alias("before"), (state["sum"] + ratio).alias("sum"))

        return F.aggregate(_codes(token), F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("sum")), step)["sum"]

    def limit(self, token: Column, deviations: float, least: float) -> Column:
        """``deviations`` above the mean score of ordinary tokens of this length, and never under ``least``."""
        n = F.length(token)
        return F.greatest(F.lit(least), n * self.mean + F.sqrt(n) * (deviations * self.spread))


def labelled_tokens(documents: DataFrame, sample: int) -> DataFrame:
    """``random, held_out, token, n`` from ``sample`` different texts that hold credentials of known form
    and as many that hold none, chosen by a hash of the text. A fifth of the texts is held out.
    """
    text = F.col("text")
    holds = F.lit(False)
    for pattern, _, _ in PATTERNS.values():
        holds = holds | text.rlike(pattern)
    value, access, found = (F.regexp_extract_all("text", F.lit(p), F.lit(g)) for p, g, _ in PATTERNS.values())
    words = F.regexp_extract_all("text", F.lit("[A-Za-z0-9_-]{4,}"), F.lit(0))
    texts = documents.select("text").dropna().withColumn("hash", F.xxhash64("text"))
    marks = materialize(texts.select("hash", holds.alias("random")).distinct())  # copies of a text count once
    first = [marks.filter(F.col("random") == random).orderBy("hash").limit(sample) for random in (True, False)]
    rows = texts.join(F.broadcast(first[0].unionByName(first[1])), "hash").dropDuplicates(["hash"])
    credentials = F.concat(F.filter(value, lambda v: v.rlike("[0-9]")), access, found)
    ordinary = F.concat(words, F.transform(words, F.initcap), F.transform(words, F.upper))  # identifiers write any word so
    tokens = rows.select("random", (F.pmod("hash", F.lit(5)) == 0).alias("held_out"), F.explode(F.when(F.col("random"), credentials).otherwise(ordinary)).alias("token"))
    return materialize(tokens.groupBy("random", "held_out", "token").agg(F.count("*").alias("n")))


def train_models(documents: DataFrame, sample: int = 2_000) -> Models:
    """Learn both models, and from held-out words how ordinary tokens score for their length.

    Each model starts from even chances, so missing examples leave a usable ratio.
    """
    tokens = labelled_tokens(documents, sample)
    codes = tokens.filter("NOT held_out").withColumn("codes", _codes(F.col("token")))
    pairs = F.zip_with(F.concat(F.array(F.lit(0)), "codes"), "codes", _pair)
    counts = codes.select("random", "n", F.explode(pairs).alias("pair")).dropna().groupBy("random", "pair").agg(F.sum("n").alias("n")).collect()
    width = len(ALPHABET) + 1
    models = {True: [0.5] * width**2, False: [0.5] * width**2}
    for row in counts:
        models[row["random"]][row["pair"]] += row["n"]
    totals = {k: [sum(m[a * width : (a + 1) * width]) for a in range(width)] for k, m in models.items()}
    ratios = tuple(
        log(models[True][i] / totals[True][i // width]) - log(models[False][i] / totals[False][i // width])
        for i in range(width**2)
    )
    s, n, times = Models(ratios, 0.0, 0.0).score(F.col("token")), F.length("token"), F.col("n")
    sums = tokens.filter("held_out AND NOT random").agg(*[
        F.sum(times * v).alias(name) for name, v in {"s": s, "l": n, "ss": s * s, "sl": s * n, "ll": n * n}.items()
    ]).first()
    if not sums["l"]:
        return Models(ratios, 0.0, 0.0)
    mean = sums["s"] / sums["l"]
    variance = (sums["ss"] - 2 * mean * sums["sl"] + mean**2 * sums["ll"]) / sums["l"]
    return Models(ratios, round(mean, 6), round(sqrt(max(variance, 0.0)), 6))


def random_spans(text: Column, models: Models, deviations: float = 6.0, least: float = 12.0) -> Column:
    """Spans of tokens that hold a letter and whose characters are far likelier in a random string than in an identifier."""
    text = F.coalesce(text, F.lit(""))
    judged = F.transform(
        F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)),
        lambda token: token.rlike("[A-Za-z]") & (models.score(token) >= models.limit(token, deviations, least)),
    )
    return F.when(F.exists(judged, lambda x: x), _matches(text, TOKEN, KINDS.index("random"), judged)).otherwise(
        F.array().cast(f"array<{SPAN}>")
    )


def find_secrets(documents: DataFrame, sample: int = 2_000, deviations: float = 6.0, least: float = 12.0) -> DataFrame:
    """``documents`` with one more column, ``secrets``: an array of ``start, end, kind`` by start, then kind.

    ``kind`` is a position in ``KINDS``. A random string that overlaps a
    credential of known form is not listed again. A column named ``secrets`` is replaced.
    """
    models = train_models(documents, sample)
    known = F.concat(*pattern_spans(F.col("text")).values())
    random = random_spans(F.col("text"), models, deviations, least)
    found = documents.withColumn("secrets", F.struct(known.alias("known"), random.alias("random")))
    known = F.col("secrets")["known"]
    new = F.filter(
        F.col("secrets")["random"], lambda r: ~F.exists(known, lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"]))
    )
    ordered = F.array_sort(F.transform(F.concat(known, new), lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return found.withColumn("secrets", F.transform(ordered, lambda s: F.struct(s["start"], s["end"], s["kind"])))


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of each secret; overlapping spans get one.

    The text is cut into characters once, so many secrets in a long text cost no more than a few.
    """

    def step(state: Column, span: Column) -> Column:
        gap = F.struct(state["at"].alias("start"), (span["start"] - state["at"]).alias("length"))
        gaps = F.when(span["start"] >= state["at"], F.concat(state["gaps"], F.array(gap))).otherwise(state["gaps"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), gaps.alias("gaps"))

    none = F.array().cast("array<struct<start:int,length:int>>")
    rest = F.struct(F.lit(0).alias("at"), none.alias("gaps"))
    gaps = F.aggregate(secrets, rest, step, lambda s: F.concat(
        s["gaps"], F.array(F.struct(s["at"].alias("start"), (F.length(text) - s["at"]).alias("length")))
    ))
    cut = F.struct(F.split(text, "").alias("characters"), gaps.alias("gaps"))
    kept = F.transform(F.array(cut), lambda c: F.array_join(
        F.transform(c["gaps"], lambda g: F.array_join(F.slice(c["characters"], g["start"] + 1, g["length"]), "")), mark
    ))
    return F.when(F.size(secrets) > 0, kept[0]).otherwise(text)
