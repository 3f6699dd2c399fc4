"""Benchmark questions in training text, re-worded parameters included.

Text is brought to a template: numbers, names and units after a number become typed
placeholders. A name is a run of capitalised words, wherever it stands, without the
small words that often begin a sentence; questions are also looked for in lower case. A question whose values were changed still has
the same template, so windows of template words are hash-joined. The values in the
placeholders must then map onto each other consistently, as they do when a
question was given other names, and do not when two sentences merely look alike.

Everything here is column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickermood.llm.common import text_or_empty

NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"
#: Stands between the words of one name.
JOINT = "\x04"
#: Words that are no names when capitalised.
SMALL_WORDS = (
    "the an this that these those there here he she it we you they his her its our your their my who whom whose what which when where why how "
    "if in on at by for from to of with without after before during while until since as and or but so then than is are was were do does did "
    "has have had can could will would shall should may might must let each every all some any no not both one two three many much"
).split()
#: Units of measure that count as parameters when they follow a number.
UNITS = (
    "mm cm m km mi inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons tonnes "
    "ounce ounces pound pounds ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours "
    "day days week weeks month months year years cent cents dollar dollars euro euros rupee rupees percent degrees "
    "mph kmh watts volts joules newtons"
).split()
#: Words of a question, and those of them that aren't small; with fewer it is an everyday phrase and proves nothing.
SHORTEST, TELLING = 3, 2
#: Words in a window, a power of two.
WIDTH = 8
#: Benchmark windows held in memory by every task at once.
BLOCK = 1_000_000


def plain_words(text: Column) -> Column:
    """Lower-case words without punctuation, joined by white space; names are marked
    and each is one word."""
    text = F.regexp_replace(text, r"(?<=\d)[.,](?=\d)", "")
    text = F.regexp_replace(text, r"(\p{Lu})(?=\p{Ll})(?<![\p{L}\p{N}]\p{Lu})", f" {NAME}$1")
    text = F.trim(F.regexp_replace(F.lower(text), rf"[^a-z0-9{NAME}\p{{L}}\p{{N}}]+", " "))
    text = F.regexp_replace(text, rf"{NAME}(?=(?:{'|'.join(SMALL_WORDS)})(?: |$))", "")
    return F.regexp_replace(text, rf" {NAME}(?<={NAME}[^ ]{{1,100}} {NAME})", JOINT)


def without_names(plain: Column) -> Column:
    """``plain_words`` of the same text in lower case."""
    return F.translate(plain, JOINT + NAME, " ")


def template(plain: Column) -> Column:
    """Typed placeholders for the parameters of ``plain_words``; as many words."""
    numbers = F.regexp_replace(plain, rf"(?<=\d )(?:{'|'.join(UNITS)})(?= |$)", UNIT)
    numbers = F.regexp_replace(numbers, r"(?<![^ ])\d+(?= |$)", NUMBER)
    return F.regexp_replace(F.when(plain.rlike("[0-9]"), numbers).otherwise(plain), rf"{NAME}[^ ]*", NAME)


def words(text: Column) -> Column:
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, " "))


def with_window_hashes(rows: DataFrame, tokens: str) -> DataFrame:
    """Add ``hashes``, one for each run of ``WIDTH`` tokens: the hashes of
    neighbouring runs are combined until they are that long."""
    rows, have = rows.withColumn("hashes", F.transform(tokens, lambda t: F.xxhash64(t))), 1
    while have < WIDTH:
        runs = F.greatest(F.size("hashes") - have, F.lit(0))
        rows = rows.withColumn("hashes", F.zip_with(
            F.slice("hashes", F.lit(1), runs), F.slice("hashes", F.lit(have + 1), runs), lambda a, b: F.xxhash64(a, b)))
        have *= 2
    return rows


def benchmark_windows(benchmark: DataFrame, key: str, text: str) -> DataFrame:
    """Windows of the questions that are mostly words, with the parameters at their
    ends, and the number that proves a question was copied. A question with names has
    two forms, one of them for lower-case copies."""
    rows = benchmark.select(F.col(key).alias("item"), plain_words(text_or_empty(text)).alias("plain"))
    names = F.filter(words(F.replace(F.col("plain"), F.lit(JOINT), F.lit(" " + NAME))), lambda w: w.startswith(NAME))
    rows = rows.select("item", F.transform(names, lambda w: F.translate(w, NAME, "")).alias("names"), F.posexplode(F.array_distinct(F.array("plain", without_names(F.col("plain"))))).alias("form", "plain"))
    rows = rows.select("item", "form", "names", words(F.col("plain")).alias("item_words"), words(template(F.col("plain"))).alias("kinds"))
    rows = with_window_hashes(rows, "kinds").select("item", "form", "names", "item_words", "kinds", F.posexplode("hashes").alias("item_at", "hash"))
    is_slot = lambda w: w.isin(NAME, NUMBER, UNIT)
    run = F.slice("kinds", F.col("item_at") + 1, WIDTH)
    slots = F.size(F.filter(run, is_slot))
    # Only windows with a name tell a lower-case copy from a question with other names.
    telling = (F.col("form") == 0) | F.arrays_overlap(run, "names")
    ends = [F.when(is_slot(kind := F.element_at("kinds", F.col("item_at") + at)), F.struct(kind.alias("kind"), F.element_at("item_words", F.col("item_at") + at).alias("value")))
            for at in (1, WIDTH)]
    rows = rows.where(slots <= WIDTH // 2).select("item", "form", "item_at", "hash", (slots == 0).alias("literal"), telling.alias("telling"), ends[0].alias("first"), ends[1].alias("last"))
    enough = rows.groupBy("item", "form").agg(F.least(F.count("*"), F.lit(6)).alias("enough"))
    return rows.join(enough, ["item", "form"])


def short_questions(docs: DataFrame, benchmark: DataFrame, key: str, text: str) -> DataFrame | None:
    """``(doc, item, n_windows, word_at, changed)`` for questions too short for a window
    that ``docs(doc, plain)`` hold word for word; None if there are no such questions."""
    short = benchmark.select(F.col(key).alias("item"), without_names(plain_words(text_or_empty(text))).alias("phrase"))
    short = short.withColumn("width", F.size(words(F.col("phrase")))).where(F.col("width").between(SHORTEST, WIDTH - 1))
    short = short.where(F.size(F.filter(F.array_distinct(words(F.col("phrase"))), lambda w: ~w.isin(SMALL_WORDS))) >= TELLING).checkpoint()
    widths = sorted(r["width"] for r in short.select("width").distinct().collect())
    if not widths:
        return None
    rows, runs = docs.select("doc", words(without_names(F.col("plain"))).alias("doc_words")).withColumn("run", F.col("doc_words")), []
    for n in range(1, widths[-1] + 1):
        if n > 1:
            left = F.greatest(F.size("run") - 1, F.lit(0))
            rows = rows.withColumn("run", F.zip_with(F.slice("run", F.lit(1), left), F.slice("doc_words", F.lit(n), left), lambda a, b: F.concat_ws(" ", a, b)))
        if n in widths:
            runs.append(rows.select("doc", F.posexplode("run").alias("word_at", "phrase")))
    found = reduce(DataFrame.union, runs).join(short, "phrase").groupBy("doc", "item").agg(F.min("word_at").alias("word_at"))
    return found.select("doc", "item", F.lit(1).cast("long").alias("n_windows"), "word_at", F.lit(False).alias("changed"))


def one_to_one(pairs: Column) -> Column:
    """Each value stands for one other value, both ways."""
    return (F.size(F.array_distinct(F.transform(pairs, lambda p: p["ours"]))) == F.size(pairs)) & (
        F.size(F.array_distinct(F.transform(pairs, lambda p: p["theirs"]))) == F.size(pairs))


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(key, item_key, n_windows, word_at, reparameterised)`` for every document that
    holds a benchmark question or a passage of one.

    A passage counts from six neighbouring windows of eight words, thirteen words in
    all, or every window of a shorter question; questions of three to seven words match
    whole and word for word, and everyday phrases aren't looked for. Windows without placeholders count
    by themselves; others count if the passage's names map one to one.
    ``word_at`` is the first matching word, a name of several words counted as one
    except for questions under eight words. Null texts match nothing, and
    documents with equal keys count as one. Other columns are ignored.

    The questions are held in memory in blocks of bounded size; a benchmark of more
    than one block takes a pass over the documents for each.
    """
    windows = benchmark_windows(benchmark, item_key, item_text).checkpoint()
    blocks = max(1, -(-windows.count() // BLOCK))
    plain = docs.select(F.col(key).alias("doc"), plain_words(text_or_empty(text)).alias("plain"))
    rows = plain.select("doc", words(F.col("plain")).alias("doc_words"), words(template(F.col("plain"))).alias("kinds"))
    # The outer form, as the other one works everything out twice to skip short texts.
    rows = with_window_hashes(rows, "kinds").select("doc", "doc_words", F.posexplode_outer("hashes").alias("doc_at", "hash"))
    found = reduce(DataFrame.union, [matches(rows, windows.where(F.pmod("hash", F.lit(blocks)) == b)) for b in range(blocks)])
    runs = found.groupBy("doc", "item", "form", "shift").agg(
        F.max("enough").alias("enough"), F.count("*").alias("n_windows"), F.count_if("literal").alias("literal"), F.bool_or("telling").alias("telling"), F.min("doc_at").alias("word_at"),
        F.array_union(F.collect_set("first"), F.collect_set("last")).alias("slots"))
    names = F.filter("slots", lambda s: s["kind"] == NAME)
    runs = runs.where("telling").where((F.col("literal") >= F.col("enough")) | ((F.col("n_windows") >= F.col("enough")) & one_to_one(names)))
    changed = F.exists("slots", lambda s: s["ours"] != s["theirs"])
    best = F.max_by(F.struct("n_windows", "word_at", changed.alias("changed")), F.struct("n_windows", -F.col("word_at"))).alias("best")
    leaks = runs.groupBy("doc", "item").agg(best).select("doc", "item", "best.*")
    short = short_questions(plain, benchmark, item_key, item_text)
    leaks = leaks if short is None else leaks.union(short)
    return leaks.select(F.col("doc").alias(key), F.col("item").alias(item_key), "n_windows", "word_at", F.col("changed").alias("reparameterised"))


def matches(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Document windows that are a question's, each with the values in its first and
    last placeholder on both sides. ``windows`` is at most a block."""
    found = rows.join(F.broadcast(windows), "hash")

    def both(end: str, at: int) -> Column:
        return F.when(F.col(end).isNotNull(), F.struct(
            F.col(f"{end}.kind").alias("kind"), F.col(f"{end}.value").alias("theirs"), F.element_at("doc_words", F.col("doc_at") + at).alias("ours"))).alias(end)

    return found.select("doc", "item", "form", (F.col("doc_at") - F.col("item_at")).alias("shift"), "doc_at", "enough", "literal", "telling", both("first", 1), both("last", WIDTH))
