"""Secrets in texts: fixed patterns, and character Markov models that tell random strings from ordinary identifiers.

Everything runs as DataFrame expressions. Long runs of key characters are cut at slashes, and each part is scored by the
log-likelihood ratio of its character pairs under two models, one of random strings and one of ordinary words, names,
numbers and dates, both counted from labelled samples. Long stretches of random parts are reported besides what the
patterns find, so a key with slashes is found whole and a path around a key stays.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.texts import read_table

#: Keyword, separator and value; the value needs 6 characters. Then access key ids and long hexadecimal strings.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGN_KEY = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGN_WORD = r"(?i:passw|secret|token|api_?key)"
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "markov")
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"

#: Runs that the Markov models judge, and the mean log-likelihood ratio a character pair from which they count.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
MIN_RATIO = 0.5
#: The shortest stretch that is reported, and the evidence against randomness that parts between two random ones may add.
MIN_LENGTH, MAX_LOSS = 20, 2.0
#: No pair tells more than this against or for randomness: keys may hold words, and samples never hold every ordinary name.
MIN_PAIR, MAX_PAIR = -1.0, 2.5
#: What is learnt as ordinary: whole parts of runs, too short to be keys.
ORDINARY = r"(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{2,19}(?![A-Za-z0-9+_-])"
#: Ordinary in any collection: parts of paths, names in programs and frequent words, so small vocabularies don't mislead.
COMMON = """
usr local lib bin share doc src main java org com net www http https html index page blog news archive images assets static
python package packages dist site node modules webpack plugin example examples test tests config default settings properties
controller service factory abstract manager handler request response server client session user account profile login admin
database query table column schema record value values object string number integer boolean array buffer byte stream file
folder path name type class function method module import export return public private protected static final void interface
create update delete insert select remove read write open close start stop begin end first last next previous before after
maximum minimum connection pool size limit timeout thread process memory cache queue message event listener callback async
about people government president city council meeting report company business market economy world country national public
health school university student research science technology computer software hardware internet language english history
music video photo picture movie television sport football game player team week month year january february march april june
july august september october november december monday tuesday wednesday thursday friday saturday sunday morning evening
review article story comment question answer problem solution product price quality customer order shipping payment invoice
the and for with that this from have not you are was will would could should there their what which when where how why who
very much many more most some other such only also even because through between without during against under over again
application document format version release notes update upgrade install download upload directory development environment
"""
#: Texts whose words teach the model of ordinary identifiers.
SAMPLE_ROWS = 1000
#: Matches in one text whose places are summed up together.
GROUP = 256
#: Character codes from ``+`` to ``z``; others share the last place.
LOW, SIZE = 43, 81


def _code(char: Column) -> Column:
    code = F.ascii(char) - LOW
    return F.when(code.between(0, SIZE - 2), code).otherwise(SIZE - 1)


def _pairs(value: Column) -> Column:
    """The number of each pair of neighbouring characters."""
    chars = F.split(value, "")
    count = F.greatest(F.length(value) - 1, F.lit(0))
    return F.zip_with(F.slice(chars, 1, count), F.slice(chars, 2, count), lambda a, b: _code(a) * SIZE + _code(b))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs from ``samples`` (``value``, ``is_random``).

    The result has one number for each pair of the ``SIZE`` characters, whatever the samples' size. Null and
    one-character values are ignored; pairs unseen in both classes count nearly nothing. Repeated and successive characters
    never tell for randomness, so ruled lines and alphabets stay ordinary.
    """
    values = samples.where("length(value) >= 2 and is_random is not null").groupBy("is_random", "value").agg(F.count("*").alias("n"))
    pairs = values.select("is_random", "n", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = {(row["is_random"], row["pair"]): row["n"] for row in pairs.groupBy("is_random", "pair").agg(F.sum("n").alias("n")).collect()}

    def chances(is_random: bool) -> list[list[float]]:
        """Of each next character after each one; what a character rarely precedes leans on how common the next one is."""
        table = [[counts.get((is_random, first * SIZE + k), 0) for k in range(SIZE)] for first in range(SIZE)]
        common = [sum(column) + 0.5 for column in zip(*table)]
        return [[(n + 5 * c / sum(common)) / (sum(row) + 5) for n, c in zip(row, common)] for row in table]

    ratios = [math.log(a / b) for row in zip(chances(True), chances(False)) for a, b in zip(*row)]
    return [max(MIN_PAIR, min(ratio, 0 if k % SIZE - k // SIZE in (0, 1) else MAX_PAIR)) for k, ratio in enumerate(ratios)]


def labelled_samples(documents: DataFrame, max_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Labelled strings from at most ``max_rows`` texts: their words are ordinary, digests of the texts are random.

    The texts with the smallest hashes are used, each once, so reruns agree; they are drawn by hash before texts are moved. The digests appear in Base64, hexadecimal and capitals,
    as generated keys do. Words, numbers and dates are taken as they stand outside pattern matches. Words also appear in
    capitals and joined to names, and each text adds ``COMMON``, a long number and a date, so texts without any teach these too.
    """
    hashed = documents.select("text", F.xxhash64("text").alias("_hash")).where("text is not null")
    drawn = hashed.select("_hash").distinct().orderBy("_hash").limit(max_rows)
    texts = hashed.join(F.broadcast(drawn), "_hash").dropDuplicates(["_hash"]).select("text")
    digest = F.sha2("text", 512)
    keys = F.array(F.rtrim(F.regexp_replace(F.base64(F.unhex(digest)), "=+", "")), F.substring(digest, 1, 40), F.conv(F.substring(digest, 1, 15), 16, 36))
    random = texts.select(F.explode(keys).alias("value"), F.lit(True).alias("is_random"))
    clean = F.regexp_replace("text", f"{ASSIGN}|{ACCESS}|{HEX}", " ")
    words = texts.select("text", F.array_union(F.regexp_extract_all(clean, F.lit(ORDINARY), F.lit(0)), F.split(F.lit(COMMON.strip()), r"\s+")).alias("words"))
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.pmod(F.xxhash64("text"), F.lit(30_000)).cast("int")).cast("string")
    some = F.slice("words", 1, 20)
    names = F.array(F.array_join(F.transform(some, F.initcap), ""), F.array_join(some, "_"), F.conv(F.substring(digest, 1, 15), 16, 10), date)
    ordinary = F.concat("words", F.transform("words", F.upper), names)
    return words.select(F.explode(ordinary).alias("value"), F.lit(False).alias("is_random")).unionByName(random)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def _ends(sizes: Column) -> Column:
    """Running sums of an array of lengths."""
    return F.aggregate(
        sizes, F.expr("named_struct('at', 0, 'ends', cast(array() as array<int>))"),
        lambda a, n: F.struct((a["at"] + n).alias("at"), F.concat(a["ends"], F.array(a["at"] + n)).alias("ends")), lambda a: a["ends"],
    )


def _pieces(text: Column, pattern: str) -> Column:
    """A text cut at the matches of a pattern: what stands before each match, and the match (null after the last)."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))


def _spans(text: Column, kind: int, pattern: str, may: Column, keep=None) -> Column:
    """Matches of a pattern as (start, kind, end), in code points, from the text between them.

    Places are summed up within groups of ``GROUP`` matches and over the groups, so time grows with the number of matches.
    """

    def size(piece: Column) -> Column:
        return F.length(piece["gap"]) + F.coalesce(F.length(piece["match"]), F.lit(0))

    def span(piece: Column, end: Column) -> Column:
        return F.struct((end - F.length(piece["match"])).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["match"].alias("value"))

    def placed(groups: Column) -> Column:
        ends = _ends(F.transform(groups, lambda group: F.aggregate(group, F.lit(0), lambda a, piece: a + size(piece))))
        before = F.concat(F.array(F.lit(0)), ends)
        return F.flatten(F.zip_with(groups, F.slice(before, 1, F.size(groups)), lambda group, at: F.zip_with(group, _ends(F.transform(group, size)), lambda piece, end: span(piece, at + end))))

    def grouped(pieces: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(GROUP)), lambda first: F.slice(pieces, first, GROUP))

    found = F.filter(_with(_with(_pieces(text, pattern), grouped), placed), lambda s: s["value"].isNotNull())
    return F.when(may, F.filter(found, keep) if keep else found).otherwise(F.expr(f"cast(array() as {SPANS})"))


def _blanked(text: Column, pattern: str, may: Column, keep=None) -> Column:
    """The text with blanks in place of matches."""

    def piece(p: Column) -> Column:
        blanks = F.repeat(F.lit(" "), F.length(p["match"]))
        return F.concat(p["gap"], F.coalesce(F.when(keep(p["match"]), blanks).otherwise(p["match"]) if keep else blanks, F.lit("")))

    return F.when(may, F.array_join(F.transform(_pieces(text, pattern), piece), "")).otherwise(text)


def _random_stretches(run: Column, table: Column, min_ratio: float) -> Column:
    """Stretches of a run from one random part to another, with no more than ``MAX_LOSS`` lost between them."""

    def weight(part: Column) -> Column:
        return F.aggregate(_pairs(part), F.lit(0.0), lambda a, pair: a + F.get(table, pair) - min_ratio)

    def closed(a: Column) -> Column:
        span = F.struct(a["start"].alias("start"), run["kind"].alias("kind"), a["end"].alias("end"), F.substring(run["value"], a["start"] - run["start"] + 1, a["end"] - a["start"]).alias("value"))
        return F.when((a["end"] - a["start"] >= MIN_LENGTH) & (a["best"] > 0), F.concat(a["found"], F.array(span))).otherwise(a["found"])

    def state(at: Column, start: Column, end: Column, best: Column, now: Column, found: Column) -> Column:
        return F.struct(at.alias("at"), start.alias("start"), end.alias("end"), best.alias("best"), now.alias("now"), found.alias("found"))

    def step(a: Column, part: Column) -> Column:
        end, now = a["at"] + part["size"], a["now"] + part["weight"]
        return (
            F.when(part["weight"] <= 0, state(end + 1, a["start"], a["end"], a["best"], now, a["found"]))
            .when((a["end"] > a["start"]) & (a["now"] >= a["best"] - MAX_LOSS), state(end + 1, a["start"], end, now, now, a["found"]))
            .otherwise(state(end + 1, a["at"], end, part["weight"], part["weight"], closed(a)))
        )

    parts = F.transform(F.split(run["value"], "/", -1), lambda part: F.struct(F.length(part).alias("size"), weight(part).alias("weight")))
    nothing = F.expr(f"cast(array() as {SPANS})")
    return F.aggregate(parts, state(run["start"], F.lit(0), F.lit(0), F.lit(0.0), F.lit(0.0), nothing), step, closed)


def find_secrets(df: DataFrame, ratios: list[float], text: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """Adds ``secrets`` to each text: structs of ``start``, ``kind`` (a place in ``KINDS``), ``end`` and ``value``.

    Pattern matches stay as they are; the Markov models judge what is left of each run on either side of them.
    Starts and ends count code points, the end exclusive. Null and empty texts have none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def long_value(match: Column) -> Column:
        return F.length(F.regexp_replace(match, ASSIGN_KEY, "")) >= 6

    base = F.concat(
        _spans(whole, 0, ASSIGN, whole.rlike(ASSIGN_WORD), lambda s: long_value(s["value"])),
        _spans(whole, 1, ACCESS, whole.contains("AKIA")),
        _spans(whole, 2, HEX, whole.rlike(HEX)),
    )
    rest = _blanked(whole, ASSIGN, whole.rlike(ASSIGN_WORD), long_value)
    for pattern in (ACCESS, HEX):
        rest = _with(rest, lambda text, pattern=pattern: _blanked(text, pattern, text.rlike(pattern)))
    runs = _spans(F.col("_rest"), 3, CANDIDATE, F.col("_rest").rlike(CANDIDATE))
    more = F.flatten(F.transform(runs, lambda run: _random_stretches(run, table, min_ratio)))
    found = df.withColumn("_base", base).withColumn("_rest", rest).withColumn("_more", more)
    return found.withColumn("secrets", F.array_sort(F.concat("_base", "_more"))).drop("_base", "_rest", "_more")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _number(kind: int) -> Column:
    """How many of a text's secrets are of one kind."""
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(documents, train(labelled_samples(documents))).select("doc_id", "secrets")
    count = [_number(k).alias(f"n_{KINDS[k]}") for k in range(3)]
    base = _listed(F.filter("secrets", lambda s: s["kind"] < 3))
    return found.select("doc_id", *count, F.sha2(base.cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def redact(df: DataFrame, ratios: list[float], text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Puts ``mark`` in place of each secret; texts without secrets stay as they are."""
    found = find_secrets(df.withColumn("_whole", F.struct(*df.columns)), ratios, text)
    whole = F.col(f"_whole.{text}")
    new = F.aggregate(
        "secrets",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("done")),
        lambda a, s: F.when(s["end"] <= a["at"], a).otherwise(
            F.struct(
                s["end"].alias("at"),
                F.concat(a["done"], F.when(s["start"] >= a["at"], F.concat(F.substring(whole, a["at"] + 1, s["start"] - a["at"]), F.lit(mark))).otherwise("")).alias("done"),
            )
        ),
        lambda a: F.concat(a["done"], F.substring(whole, a["at"] + 1, F.length(whole))),
    )
    new = F.when(F.size("secrets") > 0, new).otherwise(whole)
    return found.select(*((new if c == text else F.col(f"_whole.`{c}`")).alias(c) for c in df.columns))
