"""Text quality signals for any language with whitespace-delimited words."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trackmill.llm.arrays import Parts, lengths_to_offsets
from trackmill.llm.runtime import Columns, sanitize_text, with_arrow_columns

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_echo_words",
    "n_letter_words",
    "n_upper_words",
    "n_short_words",
    "n_noisy_words",
)

# Length-normalized signals (fractions and means). Each is null for a text with no words.
RATIOS = {
    "word_length": "try_divide(word_chars, n_words)",
    "symbols": "try_divide(n_symbols, n_words)",
    "dup_lines": "try_divide(n_dup_lines, n_lines)",
    "repeats": "try_divide(n_repeat_words, n_words)",
    "variety": "try_divide(ln(n_distinct_words + 1), ln(n_words + 1))",
    "echoes": "try_divide(n_echo_words, n_words)",
    "letters": "try_divide(n_letter_words, n_words)",
    "capitals": "try_divide(n_upper_words, n_words)",
    "short_words": "try_divide(n_short_words, n_words)",
    "noise": "try_divide(n_noisy_words, n_words)",
}


def _flag_repeated_words(words: Parts, per_text_codes: np.ndarray) -> np.ndarray:
    """Flag words in trigrams that repeat within their text. ``per_text_codes`` must not be shared across texts."""
    starts = np.flatnonzero(words.rows[:-2] == words.rows[2:])
    vocab_size = len(words.distinct)
    codes = per_text_codes[starts]
    for offset in (1, 2):
        codes = pd.factorize(codes * vocab_size + words.codes[starts + offset])[0]
        is_duplicate = np.bincount(codes)[codes] > 1
        starts = starts[is_duplicate]
        codes = codes[is_duplicate]
    is_repeated = np.zeros(len(words.rows), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return is_repeated


def _dictionary_encode_per_text(parts: Parts) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode (row, value) pairs, returning each part's code and each code's row index."""
    vocab_size = max(len(parts.distinct), 1)
    codes, pairs = pd.factorize(parts.rows * vocab_size + parts.codes)
    return codes, pairs // vocab_size


def _compute_signals(texts: pa.Array) -> Columns:
    words = Parts.of(pc.ascii_split_whitespace(texts))
    words = words.where(pc.not_equal(words.distinct, ""))
    lines = Parts.of(pc.split_pattern(texts, "\n"))
    lines = lines.where(pc.not_equal(pc.ascii_ltrim_whitespace(lines.distinct), ""))

    def count_per_text(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=len(texts))

    n_words = count_per_text(words.rows)
    n_lines = count_per_text(lines.rows)
    vocab = words.distinct

    def sum_per_text(per_word: pa.Array) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(per_word.to_numpy(zero_copy_only=False)[words.codes])[
                lengths_to_offsets(n_words)
            ]
        )

    per_text_codes, distinct_rows = _dictionary_encode_per_text(words)
    return {
        "n_words": n_words,
        "word_chars": sum_per_text(pc.utf8_length(vocab)),
        "n_symbols": sum_per_text(pc.count_substring_regex(vocab, "[#*$%&|<>]")),
        "n_dup_lines": n_lines - count_per_text(_dictionary_encode_per_text(lines)[1]),
        "n_repeat_words": count_per_text(
            words.rows[_flag_repeated_words(words, per_text_codes)]
        ),
        "n_lines": n_lines,
        "n_distinct_words": count_per_text(distinct_rows),
        "n_echo_words": count_per_text(
            words.rows[1:][per_text_codes[1:] == per_text_codes[:-1]]
        ),
        "n_letter_words": sum_per_text(pc.match_substring_regex(vocab, r"\pL")),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(vocab)),
        "n_short_words": sum_per_text(
            pc.and_(pc.utf8_is_alpha(vocab), pc.less_equal(pc.utf8_length(vocab), 4))
        ),
        "n_noisy_words": sum_per_text(
            pc.match_substring_regex(vocab, "[!?#*$%&|<>=_~^+]{2}")
        ),
    }


def with_signals(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add the ``SIGNALS`` columns, which are all zero for null or blank text. Words are split on ASCII whitespace.

    - ``n_words``, ``n_distinct_words``, ``word_chars``: words, distinct words and total code points in words;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``n_repeat_words``: words in a trigram that occurs more than once in the text;
    - ``n_echo_words``: words identical to the previous word;
    - ``n_letter_words``, ``n_upper_words``, ``n_short_words``: words containing a letter, uppercase words and
      alphabetic words of at most four letters;
    - ``n_noisy_words``: words with two consecutive symbols, exclamation marks or question marks.
    """
    return with_arrow_columns(
        docs,
        [sanitize_text(text_column)],
        _compute_signals,
        ", ".join(f"{name} long" for name in SIGNALS),
    )
