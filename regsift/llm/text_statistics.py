"""Text statistics as native column expressions, with no shuffle or Python UDFs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from regsift.llm.corpus import SPACES, WORD

SYMBOL = "[#*$%&|<>]"
NON_LETTER = rf"[^\p{{L}}\p{{M}}{SPACES}]"
WINDOW_WORDS = 3
POSITION_MASK = 0xFFFFFFFF


def _evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it in a higher-order function."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _filter_duplicate_items(items: Column, is_match) -> Column:
    """Sort the items and keep those that match an adjacent item according to ``is_match``."""

    def find_adjacent_matches(sorted_items: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(sorted_items))
        match_indices = F.filter(
            indices,
            lambda i: is_match(F.get(sorted_items, i - 1), F.get(sorted_items, i)),
        )
        return F.transform(
            F.array_union(match_indices, F.transform(match_indices, lambda i: i - 1)),
            lambda i: sorted_items[i],
        )

    return _evaluate_once(F.sort_array(items), find_adjacent_matches)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Windows are first sorted as integers, with the hash in the high bits and the position in the low
    bits. Only the few that share a hash are then compared by their words.
    """

    def encode_window(start: Column) -> Column:
        window = [words[start + offset] for offset in range(WINDOW_WORDS)]
        return F.xxhash64(*window).bitwiseAND(~POSITION_MASK) + start

    def decode_window(key: Column) -> Column:
        start = key.bitwiseAND(POSITION_MASK).cast("int")
        return F.struct(
            F.array_join(F.slice(words, start + 1, WINDOW_WORDS), " ").alias("words"),
            start.alias("start"),
        )

    keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), encode_window
    )
    candidates = _filter_duplicate_items(
        keys, lambda a, b: a.bitwiseXOR(b).bitwiseAND(~POSITION_MASK) == 0
    )
    duplicates = _filter_duplicate_items(
        F.transform(candidates, decode_window), lambda a, b: a["words"] == b["words"]
    )
    positions = F.transform(
        duplicates,
        lambda window: F.sequence(window["start"], window["start"] + WINDOW_WORDS - 1),
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, F.size(F.array_distinct(F.flatten(positions)))
    ).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    - ``n_words``: words.
    - ``word_chars``: characters in words.
    - ``n_symbols``, ``n_non_letters``: symbols and non-letters among those characters.
    - ``n_lines``: lines that contain a word.
    - ``n_dup_lines``: such lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_non_letters": F.regexp_count(text, F.lit(NON_LETTER)),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )
