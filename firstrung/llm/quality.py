"""Document quality filtering with thresholds on length and on symbol, stop-word and line ratios.

The thresholds compile to a single projection of built-in functions, with no Python UDF or shuffle.
Metrics follow Rae et al., "Scaling Language Models" (2021), with limits that let short prose pass.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    right,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from firstrung.functions.text import or_blank
from firstrung.llm.text import WORD, all_columns, let, words

WINDOW_WORDS = 5

# The most common function words in each language.
STOP_WORDS = {
    "de": "auf das dem den der die ein eine für im in ist mit nicht sich und von zu".split(),
    "en": "a and are as be for have in is it of on that the this to was with".split(),
    "es": "a con de del el en es la las los no para por que se un una y".split(),
    "fr": "à dans de des du en est et la le les pas pour que qui un une".split(),
}

# Ratio name -> (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "upper_case_share": ("n_upper_case", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on a count or ratio, applied to texts of at least `from_words` words."""

    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def is_broken(self, counts: Column) -> Column:
        """Return whether the metric is out of bounds. A null metric never fails."""
        if self.measure in RATIOS:
            value = try_divide(*(counts[name] for name in RATIOS[self.measure]))
        else:
            value = counts[self.measure]
        is_out_of_bounds = (value < lit(self.low)) | (value > lit(self.high))
        return (counts["n_words"] >= self.from_words) & is_out_of_bounds.eqNullSafe(
            True
        )


THRESHOLDS = (
    Threshold("n_words", low=10),
    Threshold("mean_word_length", low=2, high=15),
    Threshold("symbols_per_word", high=0.25),
    Threshold("non_letter_share", high=0.5),
    Threshold("upper_case_share", high=0.5),
    Threshold("stop_word_share", low=0.02, from_words=50),
    Threshold("repeat_word_share", high=0.2),
    Threshold("dup_line_share", high=0.5),
    Threshold("bullet_line_share", high=0.9, from_words=50),
    Threshold("ellipsis_line_share", high=0.5, from_words=50),
)


def evaluate_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    text_col: str = "text",
    lang_col: str | None = "lang",
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Add per-document counts, the names of failed metrics (`broken`) and a pass flag (`kept`).

    Words are split on ASCII whitespace, and lines without any words are ignored.

        n_words, word_chars              words, and their total length in code points
        n_symbols                        occurrences of the characters #*$%&|<>
        n_non_letters, n_upper_case      non-letter and uppercase characters within words
        n_stop_words                     stop words of any language; null if the row's has no list
        n_repeat_words                   words covered by 5-grams that occur more than once
        n_lines, n_dup_lines             lines, and duplicates of an earlier line
        n_bullet_lines, n_ellipsis_lines lines starting with a bullet, or ending with an ellipsis

    Null text is treated as empty and fails the minimum word count. Ratios with a zero denominator
    never fail. The stop-word check is skipped for null or unlisted languages; `lang_col=None`
    enables it regardless of language. Rows, including duplicates, are evaluated independently in
    O(n log n) time for n words. Existing columns with the same names as the added ones are
    overwritten, and empty input produces empty output.
    """
    report = _quality_report(thresholds, text_col, lang_col, stop_words)
    report_columns = documents.select(report).columns
    return documents.select(*all_columns(documents.drop(*report_columns)), report)


def filter_quality_documents(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    text_col: str = "text",
    lang_col: str | None = "lang",
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, with their columns unchanged."""
    failures = let(
        _text_counts(text_col, lang_col, stop_words),
        lambda counts: _failed_thresholds(thresholds, counts),
    )
    return documents.filter(size(failures) == 0)


def _quality_report(
    thresholds: Sequence[Threshold],
    text_col: str,
    lang_col: str | None,
    stop_words: Mapping[str, Sequence[str]],
) -> Column:
    def add_check_results(counts: Column) -> Column:
        failures = _failed_thresholds(thresholds, counts)
        return counts.withField("broken", failures).withField(
            "kept", size(failures) == 0
        )

    # A single-row generator is evaluated only once, no matter how many of its columns are read.
    return inline(
        transform(
            array(_text_counts(text_col, lang_col, stop_words)), add_check_results
        )
    )


def _failed_thresholds(thresholds: Sequence[Threshold], counts: Column) -> Column:
    names = [when(rule.is_broken(counts), rule.measure) for rule in thresholds]
    return F.filter(array(*names).cast("array<string>"), lambda name: name.isNotNull())


def _text_counts(
    text_col: str, lang_col: str | None, stop_words: Mapping[str, Sequence[str]]
) -> Column:
    text = or_blank(text_col)
    all_stop_words = sorted(
        {word for word_list in stop_words.values() for word in word_list}
    )
    has_stop_word_list = col(lang_col).isin(list(stop_words)) if lang_col else lit(True)

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def compute_counts(parsed: Column) -> Column:
        all_words = parsed["words"]
        lines = parsed["lines"]
        stop_word_count = _count_if(
            all_words, lambda word: lower(word).isin(all_stop_words)
        )
        counts = {
            "n_words": size(all_words),
            "word_chars": length(array_join(all_words, "")),
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_non_letters": count_matches(r"[^\p{L}\s\p{M}]"),
            "n_upper_case": count_matches(r"\p{Lu}"),
            "n_stop_words": when(has_stop_word_list, stop_word_count),
            "n_repeat_words": let(
                _word_ngrams(all_words), _count_words_in_repeated_ngrams
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": _count_if(
                lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s")
            ),
            "n_ellipsis_lines": _count_if(lines, _ends_with_ellipsis),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        struct(words(text_col).alias("words"), non_blank_lines.alias("lines")),
        compute_counts,
    )


def _count_if(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return size(F.filter(values, predicate))


def _ends_with_ellipsis(line: Column) -> Column:
    return right(rtrim(line), lit(4)).rlike(r"(\.\.\.|…)\s?\z")


def _word_ngrams(all_words: Column) -> Column:
    num_ngrams = greatest(size(all_words) - (WINDOW_WORDS - 1), lit(0))
    return arrays_zip(
        *(F.slice(all_words, 1 + i, num_ngrams) for i in range(WINDOW_WORDS))
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count words in repeated n-grams, found by sorting. Skip the sort if all hashes differ."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return entry["window"].eqNullSafe(prev_ngram) | entry["window"].eqNullSafe(
                next_ngram
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(WINDOW_WORDS))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    def build_sort_entry(ngram: Column, start: Column) -> Column:
        return struct(xxhash64(ngram), ngram.alias("window"), start.alias("start"))

    starts = let(
        sort_array(transform(windows, build_sort_entry)), find_duplicate_starts
    )
    hashes = transform(windows, lambda ngram: xxhash64(ngram))
    all_distinct = size(array_distinct(hashes)) == size(windows)
    return when(all_distinct, 0).otherwise(let(starts, count_covered_words))
