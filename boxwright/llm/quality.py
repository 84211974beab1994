"""Quality rules: plain repetition limits and distance from the language's usual text.

Two histograms describe a document: its character classes and its common
words.  The reference of a language is the sum of both over all its documents.
A document of sufficient length is rejected when the Jensen-Shannon distance
of either histogram from the reference is too large: such text is not prose of
its language, whatever it is.  The limit for words follows from the reference:
it lies just below the distance of a text without any common word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwright.llm.common import let, stored, words_of

SYMBOLS = "[#*$%&|<>]"
# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the", "and", "of", "to", "in", "is", "that", "for",
    "le", "la", "les", "et", "des", "en", "un", "que",
    "der", "die", "das", "und", "ein", "zu", "mit", "von",
    "el", "los", "de", "y", "una", "por", "con", "para",
)

@dataclass(frozen=True)
class Limits:
    """When a document is rejected."""

    min_words: int = 50
    # Largest share of words inside repeated three-word windows.
    max_repeated: float = 0.5
    # Documents below these sizes are too short to compare with a language.
    min_compared_words: int = 100
    max_character_distance: float = 0.25
    # Largest word distance, as a share of that of a text without common words.
    max_word_share: float = 0.95
    # Where a text without common words is nearer than this, the common words
    # are not those of the language and are not compared.
    min_word_range: float = 0.2


def _character_counts(text: Column, n_spaces: Column) -> Column:
    """Letters, digits, punctuation and symbols, white space, and further bytes of non-ASCII characters."""
    size = F.length(text)
    digits, marks = F.regexp_count(text, F.lit(r"\d")), F.regexp_count(text, F.lit(r"\p{Punct}"))
    return let(F.array(digits, marks), lambda n: F.array(
        size - n[0] - n[1] - n_spaces, n[0], n[1], n_spaces, F.octet_length(text) - size))


def _word_counts(words: Column, common: tuple[str, ...]) -> Column:
    """Occurrences of each common word, then of all other words."""
    found = F.filter(words, lambda w: w.isin(*common))
    return let(found, lambda hits: F.array(
        *[F.size(hits) - F.size(F.array_remove(hits, w)) for w in common], F.size(words) - F.size(hits)))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are sorted by their hash, then by position, so equal ones are neighbours.
    Most texts repeat no window, which is cheaper to find out.
    """
    def covered(windows: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a["hash"] == b["hash"], F.lit(False))

        twice = F.filter(windows, lambda w, k: same(w, F.get(windows, k + 1)) | same(w, F.get(windows, k - 1)))
        return F.aggregate(
            F.sort_array(twice["at"]), F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
            lambda acc, start: F.struct(start.alias("last"),
                                        (acc["n"] + F.least(F.lit(3), start - acc["last"])).alias("n")),
            lambda acc: acc["n"])

    def count(hashes: Column) -> Column:
        windows = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(windows), covered))

    hashes = F.transform(F.slice(words, 1, F.size(words) - 2), lambda w, i: F.xxhash64(w, words[i + 1], words[i + 2]))
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(let(hashes, count))


def measure(docs: DataFrame, text: str = "text", out: str = "quality") -> DataFrame:
    """Add ``out``: the counts that the rules use, one struct per document.

    A null text counts as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"\S"))
    counts = let(words_of(F.col(text)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words).alias("n_repeat_words"),
        _word_counts(words, COMMON_WORDS).alias("words")))
    struct = let(counts, lambda c: F.struct(
        c["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        c["n_repeat_words"].alias("n_repeat_words"),
        _character_counts(body, F.length(body) - c["word_chars"].cast("int")).alias("characters"),
        c["words"].alias("words")))
    return docs.withColumn(out, struct)


def language_references(measured: DataFrame, lang: str = "lang", out: str = "quality") -> DataFrame:
    """Both histograms summed over all documents of each language (null is one language)."""
    def summed(name: str, size: int) -> Column:
        return F.array(*[F.sum(F.col(out)[name][i].cast("double")) for i in range(size)]).alias(name)

    return measured.groupBy(F.col(lang).alias("_bw_lang")).agg(
        summed("characters", 5), summed("words", len(COMMON_WORDS) + 1))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return let(total, lambda n: F.transform(counts, lambda x: F.when(n > 0, x / n).otherwise(0.0)))


def jensen_shannon(left: Column, right: Column) -> Column:
    """Distance (0 to 1) between two histograms of equal length."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(_shares(left), _shares(right), lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x))))


def judge(measured: DataFrame, references: DataFrame, limits: Limits = Limits(), lang: str = "lang",
          out: str = "quality") -> DataFrame:
    """Add the verdicts ``base_failed`` and ``kept`` and both distances to ``out``.

    Short documents are judged by length and repetition alone.
    """
    wordless = F.array(*[F.lit(0.0)] * len(COMMON_WORDS), F.lit(1.0))
    ref = (references.withColumn("word_range", jensen_shannon(wordless, F.col("words")))
           .select(F.struct("*").alias("_bw_ref")))
    q = F.col(out)
    joined = measured.join(ref, F.col(lang).eqNullSafe(F.col("_bw_ref")["_bw_lang"]), "left")
    failed = ((q["n_words"] < limits.min_words)
              | (q["n_repeat_words"] > limits.max_repeated * q["n_words"]))
    character = jensen_shannon(q["characters"].cast("array<double>"), F.col("_bw_ref")["characters"])
    word = jensen_shannon(q["words"].cast("array<double>"), F.col("_bw_ref")["words"])
    word_range = F.col("_bw_ref")["word_range"]
    odd = ((q["n_words"] >= limits.min_compared_words)
           & ((F.col("_bw_character") > limits.max_character_distance)
              | ((word_range >= limits.min_word_range) & (F.col("_bw_word") > limits.max_word_share * word_range))))
    return (joined.select("*", character.alias("_bw_character"), word.alias("_bw_word"))
            .withColumn(out, q.withField("base_failed", failed).withField("kept", ~failed & ~odd)
                        .withField("character_distance", F.col("_bw_character"))
                        .withField("word_distance", F.col("_bw_word")))
            .drop("_bw_ref", "_bw_character", "_bw_word"))


def rate_quality(docs: DataFrame, limits: Limits = Limits(), text: str = "text", lang: str = "lang",
                 out: str = "quality") -> DataFrame:
    """Judge every document; returns all input columns and the struct ``out``.

    Null and blank texts have no words and fail.  Repeated rows get the same
    verdict.  An empty table gives an empty result.
    """
    references = stored(language_references(measure(docs, text, out), lang, out), "language-references")
    return judge(measure(docs, text, out), references, limits, lang, out)
