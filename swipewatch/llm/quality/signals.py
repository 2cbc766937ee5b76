"""Text quality signals, computed per row with built-in functions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
)

from swipewatch.llm.frames import AliasedFrame

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that with for it "
    "der die und den von zu das mit ist nicht "
    "le la les de des et un une est pour "
    "el los las que y en del por con para"
).split()


def with_text_signals(documents: DataFrame) -> DataFrame:
    """Add count columns computed over the full ``text``. Words are split on ASCII whitespace and lines on line feeds.

    * ``n_words``, ``n_distinct_words``, ``n_letterless_words`` and ``n_stop_words`` (distinct stop words)
    * ``word_chars`` (code points in words) and its subsets ``n_symbols``, ``n_capitals`` and ``n_non_letters``
    * ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line)
    * ``n_repeat_words``: words covered by a duplicate word trigram, including its first occurrence

    A null text is treated as empty. Every count is at most O(n log n), even for long or repetitive texts. All rows
    are preserved. Existing columns with the output names are overwritten; other columns pass through.
    """
    aliased = AliasedFrame(documents)
    text, words, lines, distinct_words = (
        col(name) for name in ("text", "words", "lines", "distinct")
    )
    num_trigrams = greatest(size(words) - 2, lit(0))
    shifted_words = [F.slice(words, start, num_trigrams) for start in (1, 2, 3)]
    positions = F.slice(sequence(lit(0), num_trigrams), 1, num_trigrams).alias("place")
    # Use separate projections so each array is built once and the sort runs with codegen.
    tokenized_df = (
        aliased.rows.withColumn("text", coalesce(aliased["text"], lit("")))
        .withColumn("words", regexp_extract_all(text, lit(WORD_PATTERN), 0))
        .withColumns(
            {
                "windows": sort_array(arrays_zip(*shifted_words, positions)),
                "distinct": array_distinct(words),
            }
        )
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
    )
    signals = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_duplicate_ngrams(col("windows")),
        "n_lines": size(lines),
        "n_distinct_words": size(distinct_words),
        "n_stop_words": size(array_intersect(distinct_words, lit(STOP_WORDS))),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
        "n_letterless_words": regexp_count(
            concat(lit(" "), text), lit(r"\s[^\p{L}\s]++(?!\S)")
        ),
    }
    return aliased.restore(
        tokenized_df.withColumns(
            {name: value.cast("long") for name, value in signals.items()}
        ),
        *signals
    )


def _count_words_in_duplicate_ngrams(trigrams: Column) -> Column:
    """Count the words covered by duplicate trigrams. ``trigrams`` must be sorted so that duplicates are adjacent."""

    def equals_previous(i: Column) -> Column:
        current = get(trigrams, i)
        previous = get(trigrams, i - 1)
        return (
            (current["2"] == previous["2"])
            & (current["1"] == previous["1"])
            & (current["0"] == previous["0"])
        )

    def get_word_positions(i: Column) -> Column:
        return array(
            *(
                trigrams[i - lag]["place"] + offset
                for lag in (0, 1)
                for offset in range(3)
            )
        )

    duplicate_indices = F.filter(sequence(lit(0), size(trigrams)), equals_previous)
    return size(
        array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
    )
