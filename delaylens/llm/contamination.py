"""Benchmark decontamination that also finds questions with other numbers, names or units.

Texts are turned into templates: numbers, names and units become typed placeholders, everything else lower case.
Windows of template tokens are hash-joined with the benchmark's. Then names must map onto each other one to one, as they
do in a re-parameterised question and do not in text that is only built alike. Numbers and units need not where other
words stand between them: equal ones often stand for different things. Windows with the benchmark's own values always count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# words that count as units of measure or money
UNITS = ("mm cm m km inch inches ft feet mile miles mg g kg t lb lbs oz ml l litre litres liter liters s sec seconds min minutes h hours "
         "day days week weeks month months year years percent eur euro euros usd dollar dollars gbp pound pounds cent cents").split()
MOST_BROADCAST_WINDOWS = 200_000
MOST_BROADCAST_IDS = 1_000_000
LEAST_FIXED_WORDS = 2  # a window with fewer says too little to match by itself when its numbers don't map one to one
ROW_REACH = 3
LEAST_WORDS = 4  # items with fewer words turn up by chance in any text


def words_of(text: Column) -> Column:
    """Words in lower case without marks; a name (any capitalised word, as names begin sentences too) begins with the character \x02."""
    joined = F.regexp_replace(text, r"[.,:](?=\p{N})(?<=\p{N}.)", "")
    named = F.regexp_replace(joined, r"(?=\p{Lu}\p{Ll})(?<![\p{L}\p{N}])", "\x02")
    return F.filter(F.split(F.lower(named), r"[^\p{L}\p{N}\x02]+"), lambda w: w != "")


def placeholder(word: Column) -> Column:
    """The type of a word that a template leaves open, else NULL."""
    return (F.when(word < ":", F.when(word >= "0", F.lit("<number>")).when(word.startswith("\x02"), F.lit("<name>")))
            .when(word.isin(UNITS), F.lit("<unit>")))


def bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """then(value), with value computed once and not once for each use or element."""
    return F.transform(F.array(value), then)[0]


def template_tokens(words: Column) -> Column:
    """A hash for each word: of its placeholder, or of the word itself if it is fixed.

    A value with ROW_REACH other values on either side counts by itself, so a row of numbers only equals the same numbers.
    """
    def tokens(kinds: Column) -> Column:
        def in_a_row(i: Column) -> Column:
            near = F.lit(True)
            for k in range(1, ROW_REACH + 1):
                near = near & (i >= k) & F.get(kinds, i - k).isNotNull() & F.get(kinds, i + k).isNotNull()
            return near

        return F.transform(words, lambda w, i: F.xxhash64(F.when(F.get(kinds, i).isNull() | in_a_row(i), w).otherwise(F.get(kinds, i))))

    return bound(F.transform(words, placeholder), tokens)


def window_hashes(tokens: Column, window: int) -> Column:
    """A hash for every run of `window` tokens, each made from the hashes of two shorter runs that cover it."""
    def joined(runs: Column, step: int) -> Column:
        return bound(runs, lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    hashes, length = tokens, 1
    while length < window:
        step = min(length, window - length)
        hashes, length = joined(hashes, step), length + step
    return F.slice(hashes, 1, F.greatest(F.size(tokens) - (window - 1), F.lit(0)))


def template_runs(words: Column, window: int) -> Column:
    """The hashes of all template windows of a text, in order."""
    return bound(template_tokens(words), lambda tokens: window_hashes(tokens, window))


def template_windows(texts: DataFrame, key: str, window: int) -> DataFrame:
    """key, position, hash and words of every run of `window` template tokens."""
    def cut(words: Column, runs: Column) -> Column:
        return F.transform(runs, lambda run, i: F.struct(i.alias("position"), run.alias("run"), F.slice(words, i + 1, window).alias("words")))

    runs = bound(words_of(F.col("text").cast("string")), lambda words: bound(template_runs(words, window), lambda runs: cut(words, runs)))
    return texts.select(key, F.inline(runs))


def sharing_documents(docs: DataFrame, known: DataFrame, window: int) -> DataFrame:
    """The documents that share a template window with the benchmark: only these few need their words cut into windows."""
    every = bound(words_of(F.col("text").cast("string")), lambda words: template_runs(words, window))
    ids = (docs.select("doc_id", F.explode(every).alias("run")).join(known, "run", "left_semi")
           .select(F.col("doc_id").alias("_shares")).distinct().checkpoint())
    ids = F.broadcast(ids) if ids.count() <= MOST_BROADCAST_IDS else ids
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_shares")), "left_semi")


def short_items(docs: DataFrame, items: DataFrame, window: int) -> DataFrame | None:
    """Documents that hold an item of fewer than `window` words, word for word; None if there is no such item.

    Items under LEAST_WORDS words count only where a document has no other words.
    """
    plain = lambda text: F.transform(words_of(text.cast("string")), lambda w: F.ltrim(w, F.lit("\x02")))
    short = (items.select("item_id", plain(F.col("text")).alias("words")).where(F.size("words").between(1, window - 1))
             .select("item_id", F.size("words").alias("n"), F.xxhash64("words").alias("run")).checkpoint())
    sizes = sorted(r.n for r in short.select("n").distinct().collect())
    if not sizes:
        return None

    def runs(words: Column, n: int) -> Column:
        found = F.transform(F.sequence(F.lit(1), F.size(words) - (n - 1)), lambda i: F.xxhash64(F.slice(words, i, n)))
        return F.when((F.size(words) == n) | ((F.size(words) > n) & F.lit(n >= LEAST_WORDS)), found).otherwise(F.array().cast("array<bigint>"))

    every = bound(plain(F.col("text")), lambda words: F.array_distinct(F.concat(*[runs(words, n) for n in sizes])))
    side = short.select("run", "item_id")
    side = F.broadcast(side) if short.count() <= MOST_BROADCAST_WINDOWS else side
    found = docs.select("doc_id", F.explode(every).alias("run")).join(side, "run")
    return found.select("doc_id", "item_id", F.lit(1.0).alias("share"), F.lit(0).alias("n_slots"), F.lit(False).alias("changed")).distinct()


def telling(slots: Column, window: int) -> Column:
    """Whether a window has the benchmark's own values, or else enough fixed words to be no mere row of numbers."""
    return ~F.exists(slots, lambda p: p.a != p.b) | (F.size(slots) <= window - LEAST_FIXED_WORDS)


def consistent_windows(windows: Column, window: int) -> Column:
    """Those of an alignment's windows (item_position, slots) whose values fit the item's."""
    def clashing(pairs: Column) -> Column:
        return F.filter(pairs, lambda p: F.exists(pairs, lambda q: (p.a == q.a) != (p.b == q.b)))

    pairs = F.array_distinct(F.flatten(F.transform(windows, lambda w: w.slots)))

    def fits(w: Column, clashes: Column) -> Column:
        own = F.filter(w.slots, lambda p: F.array_contains(clashes, p))
        unlike = F.exists(own, lambda p: p.a.startswith("\x02")) & F.exists(w.slots, lambda p: p.a != p.b)
        return (F.size(own) == 0) | (telling(w.slots, window) & ~unlike)

    return F.flatten(F.transform(F.array(clashing(pairs)), lambda clashes: F.filter(windows, lambda w: fits(w, clashes))))


def longest_run(positions: Column) -> Column:
    """How many of the positions follow one another without a gap, at most."""
    step = lambda s, p: F.struct(p.alias("last"), F.when(p == s.last + 1, s.run + 1).otherwise(1).alias("run"),
                                 F.greatest(s.best, F.when(p == s.last + 1, s.run + 1).otherwise(1)).alias("best"))
    start = F.struct(F.lit(-2).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("best"))
    return F.aggregate(F.array_sort(F.array_distinct(positions)), start, step, lambda s: s.best)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = 8, least_share: float = 0.5, passage_words: int = 13) -> DataFrame:
    """One row for each document and benchmark item that it holds: doc_id, item_id, share, n_slots, changed.

    A document holds an item if it has `least_share` of the item's template windows with consistent slots, or
    `passage_words` of its words in a row, however long the item is. share: part of those windows found in the document.
    n_slots: distinct placeholder values in them; changed: whether any differs from the benchmark's. Items of fewer than
    `window` words are found word for word, and those under four only as a whole document. Empty and NULL texts match
    nothing; repeated rows count once. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    items = benchmark.select("item_id", "text").distinct()
    known = template_windows(items, "item_id", window).select(
        "item_id", F.col("position").alias("item_position"), "run", F.col("words").alias("item_words")).checkpoint()
    count = known.count()
    sizes = known.groupBy("item_id").agg(F.countDistinct("item_position").alias("n_windows"))
    side = F.broadcast(known) if count <= MOST_BROADCAST_WINDOWS else known
    runs = known.select("run").distinct()
    sharing = sharing_documents(docs, F.broadcast(runs) if count <= MOST_BROADCAST_WINDOWS else runs, window)
    matched = template_windows(sharing, "doc_id", window).join(side, "run")
    slots = F.filter(F.zip_with("item_words", "words", lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
                     lambda p: placeholder(p.a).isNotNull())
    # one alignment of an item with a document: its windows keep their distance
    aligned = (matched.select("doc_id", "item_id", (F.col("position") - F.col("item_position")).alias("shift"),
                              F.struct("item_position", slots.alias("slots")).alias("w"))
               .groupBy("doc_id", "item_id", "shift").agg(F.collect_set("w").alias("windows"))
               .select("doc_id", "item_id", consistent_windows(F.col("windows"), window).alias("windows")))
    values = F.array_distinct(F.flatten("windows.slots"))
    in_a_row = longest_run(F.transform(F.filter("windows", lambda w: telling(w.slots, window)), lambda w: w.item_position)) + (window - 1)
    short = short_items(docs, items, window)
    long = (aligned.withColumn("slots", values)
            .select("doc_id", "item_id", F.size("slots").alias("n_slots"), F.exists("slots", lambda p: p.a != p.b).alias("changed"),
                    in_a_row.alias("in_a_row"), F.explode("windows.item_position").alias("item_position"))
            .groupBy("doc_id", "item_id").agg(F.countDistinct("item_position").alias("found"), F.max("n_slots").alias("n_slots"),
                                              F.max("changed").alias("changed"), F.max("in_a_row").alias("in_a_row"))
            .join(sizes, "item_id").withColumn("share", F.col("found") / F.col("n_windows"))
            .where((F.col("share") >= least_share) | (F.col("in_a_row") >= passage_words))
            .select("doc_id", "item_id", "share", "n_slots", "changed"))
    return long if short is None else long.unionByName(short)
