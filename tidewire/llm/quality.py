"""Quality rules whose cutoffs keep the loss of good documents under control.

Fixed rules drop very short and very repetitive texts. On top of them, each
measure below has a ladder of candidate cutoffs. Labelled documents decide which
are allowed, separately for each language: a cutoff counts as safe only if an
exact binomial test shows that it rejects few good documents, corrected for the
number of tests. Of the safe cutoffs the one that separates best is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.common import materialize, once, read_table

#: Good documents that all measures together may reject, at most, and how sure that must be.
RISK, DOUBT = 0.05, 0.05
#: A cutoff must reject this many times more of the bad documents than of the good ones.
GAIN = 20

#: Each measure is rejected above its cutoff; candidates from strict to mild.
LADDERS = {
    "symbols_per_word": [0.1, 0.2, 0.3, 0.5, 0.8, 1.5],
    "marks_per_word": [0.1, 0.2, 0.3, 0.5, 0.8, 1.5],
    "capital_share": [0.2, 0.3, 0.4, 0.5, 0.65, 0.8],
    "repeated_word_share": [0.1, 0.2, 0.25, 0.3, 0.4, 0.45],
    "repeated_line_share": [0.1, 0.2, 0.3, 0.4, 0.6, 0.8],
}

_WORDS = r"array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '')"
_LINES = r"filter(split(text, '\n'), line -> line rlike '[^\\x20\\x09-\\x0D]')"
#: Three-word windows as (hash, position), sorted so that equal windows meet.
_WINDOWS = """sort_array(transform(
    if(n_words >= 3, sequence(0, n_words - 3), cast(array() as array<int>)),
    i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) as hash, i as at)))"""
_REPEATED = """sort_array(transform(
    filter(windows, (w, i) -> w.hash <=> get(windows, i - 1).hash or w.hash <=> get(windows, i + 1).hash),
    w -> w.at))"""
#: Words covered by repeated windows: each adds those that the one before left out.
_COVERED = """aggregate(repeated, named_struct('n', 0, 'last', -3),
    (s, at) -> named_struct('n', s.n + least(3, at - s.last), 'last', at), s -> s.n)"""


def measure(docs: DataFrame) -> DataFrame:
    """Count words, symbols and repetitions of ``text`` and derive the measures.

    The result has the input as struct ``row``, the counts and ``measures``, an
    array in the order of ``LADDERS``. Words are separated by ASCII white space.
    A null text has no words; its counts and measures are zero.
    """
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    df = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), text)
    df = df.withColumns({"words": once(F.expr(_WORDS)), "lines": once(F.expr(_LINES))}).withColumn("n_words", F.size("words"))
    df = df.withColumn("windows", once(F.expr(_WINDOWS))).withColumn("repeated", once(F.expr(_REPEATED)))
    count = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    df = df.select(
        "row",
        F.col("n_words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count("[#*$%&|<>]+").cast("long").alias("n_symbols"),
        count("[!?]+").cast("long").alias("n_marks"),
        count("\\p{Lu}+").cast("long").alias("n_capitals"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        once(F.expr(_COVERED)).cast("long").alias("n_repeat_words"),
    )
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    measures = F.array(
        share("n_symbols", "n_words"),
        share("n_marks", "n_words"),
        share("n_capitals", "word_chars"),
        share("n_repeat_words", "n_words"),
        share("n_dup_lines", "n_lines"),
    )
    return df.withColumn("measures", once(measures)).withColumn("base_failed", base_failed())


def base_failed() -> Column:
    """Fewer than 50 words, or over half of them in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _chance(rejected: Column, good: Column, risk: float) -> Column:
    """P(X <= rejected) for X binomial(good, risk), summed term by term from zero on."""
    odds = risk / (1 - risk)
    step = f"""aggregate(sequence(0L, rejected), named_struct('log', good * ln(1 - {risk}D), 'sum', 0D),
        (s, j) -> named_struct('log', s.log + ln(greatest(good - j, 1) / (j + 1) * {odds}D), 'sum', s.sum + exp(s.log)), s -> s.sum)"""
    return F.when(rejected < good * risk, F.expr(step)).otherwise(1.0)


def safe_cutoffs(measured: DataFrame, labels: DataFrame) -> dict[str, list[float | None]]:
    """The cutoff of each measure for each language, or none where no candidate is safe.

    ``measured`` has ``doc_id``, ``lang``, ``base_failed`` and ``measures``; ``labels``
    has ``doc_id`` and ``quality`` (1 good, 0 bad, null ignored). Documents that
    fail the fixed rules don't take part. A language needs several hundred good
    documents before anything can be shown, so the result stays far smaller than
    the labels; an empty label table gives no cutoffs.
    """
    ladder = F.array(*(F.struct(F.lit(i).alias("measure"), F.lit(float(c)).alias("cutoff")) for i, cuts in enumerate(LADDERS.values()) for c in cuts))
    known = measured.where(~F.col("base_failed")).join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    tests = known.select(F.coalesce("lang", F.lit("")).alias("lang"), "quality", "measures", F.explode(ladder).alias("test"))
    over = F.get("measures", F.col("test.measure")) > F.col("test.cutoff")
    is_good, is_bad = F.col("quality") == 1, F.col("quality") == 0
    counts = tests.groupBy("lang", "test").agg(
        F.count_if(is_good).alias("good"), F.count_if(is_good & over).alias("rejected"),
        F.count_if(is_bad).alias("bad"), F.count_if(is_bad & over).alias("caught"),
    )
    risk = RISK / len(LADDERS)
    languages = counts.where(F.col("good") * -F.log1p(F.lit(-risk)) > -F.log(F.lit(DOUBT)))
    number = languages.select("lang").distinct().count() * sum(map(len, LADDERS.values()))
    gain = F.col("caught") / F.greatest("bad", F.lit(1)) - GAIN * F.col("rejected") / F.greatest("good", F.lit(1))
    safe = languages.where((_chance(F.col("rejected"), F.col("good"), risk) <= DOUBT / max(number, 1)) & (gain > 0))
    best = safe.groupBy("lang", "test.measure").agg(F.max_by("test.cutoff", F.struct(gain, "test.cutoff")).alias("cutoff"))
    found: dict[str, list[float | None]] = {}
    for row in best.collect():
        found.setdefault(row["lang"], [None] * len(LADDERS))[row["measure"]] = row["cutoff"]
    return found


def accepted(cutoffs: dict[str, list[float | None]]) -> Column:
    """Whether a measured document passes the fixed rules and its language's cutoffs."""
    verdict = ~F.col("base_failed")
    if cutoffs:
        entries = [x for lang, cuts in cutoffs.items() for x in (F.lit(lang), F.array(*(F.lit(c).cast("double") for c in cuts)))]
        own = F.try_element_at(F.create_map(*entries), F.coalesce("lang", F.lit("")))
        above = F.exists(F.arrays_zip(F.col("measures").alias("value"), own.alias("cutoff")), lambda x: x["value"] > x["cutoff"])
        verdict &= ~F.coalesce(above, F.lit(False))
    return verdict


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that pass, with their columns unchanged.

    The measured documents are stored once, so texts are neither shuffled nor
    measured again when the cutoffs are known.
    """
    stored = materialize(measure(docs).withColumn("lang", F.col("row.lang")), "measured")
    cutoffs = safe_cutoffs(stored.select("row.doc_id", "lang", "base_failed", "measures"), labels)
    return stored.where(accepted(cutoffs)).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    measured = materialize(measure(docs).select("row.doc_id", "row.lang", *counts, "base_failed", "measures"), "measured")
    kept = accepted(safe_cutoffs(measured, read_table(spark, folder, "labels")))
    return measured.select("doc_id", *counts, "base_failed", kept.alias("kept"))
