"""Quality rules: a document must read like its language.

Two histograms describe a text: its characters by class, and its words by the
most common words of its language and all others.  Running text of one language has nearly
the same two histograms everywhere, while tables, symbol soup, shouting and word
lists do not.  A document is rejected when the Jensen-Shannon distance to the
reference of its language is too large.  The references are summed over the
corpus itself: first over all texts that pass the basic counts, then again
without those that are far from the first reference.

Everything is made of built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.common import WORD, put_back, set_aside, stored

COMMON_WORDS = {
    "en": "the of and to in a is that for it was on with as be at".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par".split(),
    "de": "der die und in den von zu das mit sich des auf ist im dem nicht".split(),
    "es": "de la que el en y a los se del las un por con no una".split(),
}
SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = {"upper": r"\p{Lu}", "mark": r".,;:!?'\"()\-"}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CHARACTERS = 200
MAX_CHARACTER_DISTANCE = 0.13
MAX_WORD_DISTANCE = 0.4

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _count(text: str, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def text_statistics(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add word, symbol and repetition counts and the two histograms to each row.

    For the repeated words, every 3-word window becomes one number: its hash
    above its position.  One sort then brings equal windows together and still
    tells where they are.
    """
    kept = [c for c in docs.columns if c not in (*COUNTS, "characters", "common")]
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(WORD))
    words = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    bins = len(next(iter(COMMON_WORDS.values())))
    return (
        docs.select(*kept, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"),
                    F.coalesce(words[F.col(lang).cast("string")], F.array().cast("array<string>")).alias("_list"))
        .withColumn("_words", F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": _count("_text", SYMBOLS),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "_hashes": F.expr("transform(_words, w -> xxhash64(w))"),
            "_bits": F.expr("length(bin(size(_words)))"),
            "_places": F.expr("array_remove(transform(_words, w -> array_position(_list, w)), 0)"),
            **{f"_{k}": _count("_text", v) for k, v in CHARACTER_CLASSES.items()}})
        .withColumn("_windows", F.expr("""
            if(n_words < 3, cast(array() as array<bigint>), sort_array(transform(sequence(0, size(_words) - 3),
               i -> shiftleft(xxhash64(get(_hashes, i), get(_hashes, i + 1), get(_hashes, i + 2)), _bits) | i)))"""))
        .withColumn("_at", F.expr("""
            sort_array(transform(filter(_windows, (x, i) ->
                shiftright(x, _bits) <=> shiftright(get(_windows, i + 1), _bits)
                or shiftright(x, _bits) <=> shiftright(get(_windows, i - 1), _bits)),
              x -> x & (shiftleft(1L, _bits) - 1)))"""))
        .withColumns({
            "n_repeat_words": F.expr("""
                aggregate(_at, named_struct('n', 0L, 'end', 0L),
                          (a, p) -> named_struct('n', a.n + p + 3 - greatest(a.end, p), 'end', p + 3), a -> a.n)"""),
            "characters": F.expr("""
                array(n_symbols, _upper, _mark, length(_text) - word_chars,
                      word_chars - n_symbols - _upper - _mark)"""),
            "common": F.expr(f"""
                transform(sequence(0L, {bins}L), k -> if(k = 0, n_words - size(_places),
                                                         cast(size(_places) - size(array_remove(_places, k)) as bigint)))""")})
        .select(*kept, *COUNTS, "characters", "common"))


def _distance(counts: str, reference: str) -> Column:
    """Jensen-Shannon distance, from 0 to 1, of two histograms; null if one is missing or empty."""
    return F.expr(f"""
        sqrt(greatest(0D, aggregate(zip_with(
            transform({counts}, x -> x / aggregate({counts}, 0L, (a, y) -> a + y)),
            transform({reference}, x -> x / aggregate({reference}, 0L, (a, y) -> a + y)),
            (p, q) -> if(p > 0, p * log2(2 * p / (p + q)), 0D) + if(q > 0, q * log2(2 * q / (p + q)), 0D)),
          0D, (a, x) -> a + x) / 2))""")


def _references(rated: DataFrame, lang: str) -> DataFrame:
    """Summed histograms per language, one row each."""
    sizes = {"characters": 5, "common": len(next(iter(COMMON_WORDS.values()))) + 1}
    sums = rated.groupBy(F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("_lang")).agg(
        *[F.sum(F.get(c, F.lit(i))).alias(f"{c}{i}") for c, n in sizes.items() for i in range(n)])
    return stored(sums.select("_lang", *[F.array(*[f"{c}{i}" for i in range(n)]).alias(f"_{c}")
                                         for c, n in sizes.items()]))


def _judged(rated: DataFrame, references: DataFrame, lang: str) -> DataFrame:
    near = rated.withColumn("_lang", F.coalesce(F.col(lang).cast("string"), F.lit(""))).join(references, "_lang", "left")
    return near.withColumns({
        "character_distance": F.when(F.col("word_chars") >= MIN_CHARACTERS, _distance("characters", "_characters")),
        "word_distance": F.when(F.col("n_words") >= MIN_WORDS,
                                _distance("common", "_common"))}).drop("_lang", "_characters", "_common")


def _alike() -> Column:
    return ((F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE)
            & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE))


def rate_quality(docs: DataFrame, text: str = "text", lang: str = "lang", keep_text: bool = True) -> DataFrame:
    """Rate every row of docs; all its columns stay, the text only with ``keep_text``.

    Added: n_words, word_chars (code points in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words in
    3-word windows found twice or more), base_failed (under 50 words, or over
    half of them repeated), character_distance and word_distance to the
    reference of the language, and kept.

    A null text counts as empty, so it is rejected.  Rows without a language
    have a reference of their own.  A text with fewer than 200 characters in words,
    or 50 words, is too short for the distance in question, which is then null
    and rejects nothing.  Repeated rows are rated alike; an empty table gives an
    empty result.  Columns of docs named like an added one are replaced.
    """
    added = [*COUNTS, "base_failed", "character_distance", "word_distance", "kept"]
    docs, names = set_aside(docs, text, lang)
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    counted = text_statistics(docs, text, lang).withColumn("base_failed", failed)
    rated = stored(counted if keep_text else counted.drop(text))
    passed = rated.where("not base_failed").select(lang, "n_words", "word_chars", "characters", "common")
    first = _references(passed, lang)
    second = _references(_judged(passed, first, lang).where(_alike()), lang)
    return put_back(_judged(rated, second, lang).withColumn("kept", ~F.col("base_failed") & _alike()), names, *added)
