"""Finds secrets in texts: by their form, and by how random they look.

Three patterns find assigned passwords and tokens, access keys and long hex
strings.  Besides, every long run of letters and digits is tested for randomness
in the encoding it seems to be in: whether all characters of the alphabet are as
frequent (chi-squared), whether kinds of characters alternate as often as by chance
(runs), and whether a character tells the next (serial correlation).  A run counts
as a secret unless the three together reject randomness.  The rejection level
controls the share of false rejections among runs of about the same length, and a
run must be long enough for words of that length to be rejected.

Only built-in expressions run.  Positions count code points, ends are exclusive.
A null text is empty.  Repeated rows each give a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabrisk.session import run_dir

#: Kinds of secrets that have a form of their own, in the order they are listed: pattern, group and its least length.
FORMS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Runs that are tested for randomness have a digit and a letter; shorter ones can't be told from words.
RANDOM_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{24,}+"
#: Encodings a run can be in, the first that fits, with the size of their alphabets.
ENCODINGS = ((r"^[0-9a-f]+$", 16), (r"^[0-9A-F]+$", 16), (r"^[A-Z2-7]+$", 32), (r"^[0-9a-z]+$", 36), (r"^[0-9A-Z]+$", 36))
LARGEST_ALPHABET = 64
#: Share of false rejections among the rejected runs of a length class.
FALSE_REJECTIONS = 0.01
#: Steps in which -log p is counted, and the highest one.
STEP, LAST_STEP = 0.1, 400

SPAN = "struct<start:int,end:int>"


def spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """Start and end of every match whose group has at least ``least`` characters.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(
        F.transform(between, F.length).alias("gap"),
        F.transform(matches, F.length).alias("n"),
        F.transform(values, F.length).alias("value"),
    )
    none = F.array().cast(f"array<{SPAN}>")
    begin = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(seen: Column, part: Column) -> Column:
        start = seen["at"] + part["gap"]
        end = start + F.coalesce(part["n"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        found = F.when(part["value"] >= least, F.concat(seen["found"], span)).otherwise(seen["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(parts, begin, step, lambda seen: seen["found"])).otherwise(none)


def upper_tail(z: Column) -> Column:
    """Share of a normal distribution above z, to about three digits."""
    bounded = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * bounded + 0.070566 * bounded * bounded * bounded))


def randomness(value: Column) -> Column:
    """Chance that a random string in the value's encoding looks less random than the value."""
    n = F.length(value).cast("double")
    size = F.lit(LARGEST_ALPHABET)
    for pattern, letters in reversed(ENCODINGS):
        size = F.when(value.rlike(pattern), letters).otherwise(size)
    characters = F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0))

    def total(numbers: Column) -> Column:
        return F.aggregate(numbers, F.lit(0.0), lambda a, x: a + x)

    # Chi-squared of the characters' counts against equal ones, as a normal deviate.
    counts = F.transform(F.array_distinct(characters), lambda c: (n - F.length(F.replace(value, c, F.lit("")))))
    chi = total(F.transform(counts, lambda x: x * x)) * size / n - n
    spread = 2 / (9 * (size - 1))
    uniform = (F.pow(chi / (size - 1), F.lit(1 / 3)) - 1 + spread) / F.sqrt(spread)

    # Runs of digits and of other characters against those of a shuffled string.
    digits = F.length(F.regexp_replace(value, "[^0-9]", "")).cast("double")
    runs = F.length(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[^0-9]+", "a"))
    expected = 2 * digits * (n - digits) / n + 1
    mixed = (runs - expected) / F.sqrt(F.greatest(F.lit(0.01), (expected - 1) * (expected - 2) / (n - 1)))

    # Correlation of each character with the next.
    codes = F.transform(characters, lambda c: F.ascii(c).cast("double"))
    mean = total(codes) / n
    off = F.transform(codes, lambda x: x - mean)
    length = F.size(off)
    pairs = F.zip_with(F.slice(off, F.lit(1), length - 1), F.slice(off, F.lit(2), length - 1), lambda a, b: a * b)
    serial = total(pairs) / F.greatest(F.lit(1e-9), total(F.transform(off, lambda x: x * x))) * F.sqrt(n)

    # Fisher's method for three tests.
    logs = [upper_tail(uniform), 2 * upper_tail(F.abs(mixed)), 2 * upper_tail(F.abs(serial))]
    x = -sum((F.log(F.least(F.lit(1.0), p)) for p in logs), F.lit(0.0))
    return F.exp(-x) * (1 + x + x * x / 2)


def length_class(span: Column) -> Column:
    """Runs of about the same length share a class."""
    return F.floor(2 * F.log2((span["end"] - span["start"]).cast("double"))).cast("int")


def rejection_levels(runs: DataFrame) -> DataFrame:
    """One row with the p-value up to which each length class is rejected, as a map; from rows with class and p.

    That is the highest level at which at most FALSE_REJECTIONS of the rejected
    would look so if all runs were random.  P-values are counted in steps, so a
    class has LAST_STEP + 1 rows at most.
    """
    from pyspark.sql import Window

    step = F.least(F.lit(LAST_STEP), F.floor(-F.log(F.greatest(F.lit(1e-300), F.col("p"))) / STEP)).cast("int")
    counted = runs.groupBy("class", step.alias("step")).count()
    up_to = Window.partitionBy("class").orderBy(F.desc("step"))
    level = F.exp(-F.col("step") * STEP)
    allowed = F.sum("count").over(up_to) * FALSE_REJECTIONS / F.sum("count").over(Window.partitionBy("class"))
    levels = counted.select("class", level.alias("level"), allowed.alias("allowed")).filter("level <= allowed")
    highest = levels.groupBy("class").agg(F.max("level").alias("level"))
    return highest.agg(F.map_from_entries(F.collect_list(F.struct("class", "level"))).alias("levels"))


def of_kind(found: Column, k: int) -> Column:
    """Spans with the number of their kind, in the order in which they are sorted."""
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(k).alias("k"), s["end"].alias("end")))


def scan(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """``docs`` with ``secrets``: an array of kind, start and end for each document.

    The secrets stand by start, then in the order of FORMS, then random runs.
    What is found is written once to the session's shared folder, since the
    rejection level depends on the runs of all documents; the text only comes along
    if asked for.
    """
    text = F.coalesce("text", F.lit(""))
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if with_text or c != "text"])
    forms = [of_kind(spans(text, *form), k) for k, form in enumerate(FORMS.values())]
    tested = F.transform(
        spans(text, RANDOM_RUN, 0, 1),
        lambda r: r.withField("p", randomness(F.substring(text, r["start"] + 1, r["end"] - r["start"]))),
    )
    folder = run_dir(docs.sparkSession, "secret_scan")
    docs.select(kept.alias("kept"), F.concat(*forms).alias("forms"), tested.alias("runs")).write.parquet(folder)

    found = docs.sparkSession.read.parquet(folder)
    runs = found.select(F.explode("runs").alias("r")).select(length_class(F.col("r")).alias("class"), "r.p")
    found = found.withColumn("levels", rejection_levels(runs).scalar())
    random = F.filter(
        "runs",
        lambda r: (r["p"] > F.coalesce(F.element_at("levels", length_class(r)), F.lit(0.0)))
        & ~F.exists("forms", lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])),
    )
    kinds = F.array(*map(F.lit, [*FORMS, "random"]))
    secrets = F.transform(
        F.array_sort(F.concat("forms", of_kind(random, len(FORMS)))),
        lambda s: F.struct(F.element_at(kinds, s["k"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return found.select("kept.*", secrets.alias("secrets"))


def masked(text: Column, secrets: Column, mask: str) -> Column:
    """The text with a mask in place of every secret, one for those that overlap."""
    rest = lambda seen: F.substring(text, seen["at"] + 1, F.length(text))

    def step(seen: Column, s: Column) -> Column:
        before = F.concat(F.substring(text, seen["at"] + 1, s["start"] - seen["at"]), F.lit(mask))
        out = F.when(s["start"] < seen["at"], seen["out"]).otherwise(F.concat(seen["out"], before))
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), out.alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, begin, step, lambda seen: F.concat(seen["out"], rest(seen)))).otherwise(text)


def listed(secrets: Column) -> Column:
    """kind:start:end of every secret, with commas between."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
