"""Quality rules on repeated wording: how much of a text lies in repeated n-grams and lines.

Every text is split into words at ASCII white space. Rolling hashes of the word hashes find the
n-grams, of several lengths, that occur more than once in the text; all their occurrences count,
the first included. The share of a text's characters that lies inside them tells templates,
loops and scraped menus from prose.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.texts import map_texts

SYMBOLS = b"#*$%&|<>"

#: Lengths in words of the n-grams that are looked at.
LENGTHS = (5, 6, 7, 8, 9, 10)
#: Largest share of a text's word characters inside repeated n-grams of any of these lengths.
MAX_REPEATED_SHARE = 0.20
#: What the limits of longer n-grams fall to as texts grow. One repeated sentence weighs less the longer
#: a text is, so what is allowed beyond these shares falls with the fourth power of the number of words,
#: from ``SENTENCE_WEIGHT`` words on.
MAX_LONG_SHARES = {6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.145}
SENTENCE_WEIGHT = 200
#: Largest share of lines that occur more than once. A short text may open and close with one line.
MAX_LINE_SHARE = 0.50
MIN_WORDS = 10
MAX_REPEATED_WORD_PERCENT = 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_lengths(words: list[bytes]) -> np.ndarray:
    """Length of each word in characters."""
    joined = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(joined == 32)
    starts_char = np.cumsum((joined & 0xC0) != 0x80)
    return np.diff(starts_char[ends], prepend=0) - 1


def covered_words(hashes: np.ndarray, n: int) -> np.ndarray | None:
    """Which words lie in a window whose rolling hash occurs more than once; None if none does."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return None
    repeated = np.zeros(len(hashes) + n, np.int64)
    hit = np.zeros(len(hashes), bool)
    hit[order[1:][same]] = True
    hit[order[:-1][same]] = True
    starts = np.flatnonzero(hit)
    repeated[starts] += 1
    np.subtract.at(repeated, starts + n, 1)
    return np.cumsum(repeated)[:-1] > 0


def measure(text: bytes, lengths: tuple[int, ...]) -> tuple:
    """Counts and shares of one text, in the order of ``repetition_columns``."""
    words = text.split()
    count = len(words)
    symbols = sum(text.count(c) for c in SYMBOLS)
    if not count:
        return (0, 0, symbols, 0, 0, 0.0, *(0.0 for _ in lengths))
    chars = word_lengths(words)
    total = int(chars.sum())

    lines = [line for line in text.split(b"\n") if line.strip()]
    seen: dict[bytes, int] = {}
    for line in lines:
        seen[line] = seen.get(line, 0) + 1
    line_chars = sum(len(k) * n for k, n in seen.items() if n > 1) / sum(map(len, lines))

    base = np.fromiter(map(hash, words), np.int64, count).view(np.uint64)
    rolling, shares, repeat_words, any_left = base, {}, 0, True
    with np.errstate(over="ignore"):
        for n in range(2, max(lengths) + 1):
            if n > count or not any_left:
                break
            rolling = rolling[:-1] * _FACTOR + base[n - 1 :]
            if n not in lengths:
                continue
            covered = covered_words(rolling, n)
            any_left = covered is not None
            if any_left:
                shares[n] = float(chars[covered].sum()) / total
                if n == 5:
                    repeat_words = int(covered.sum())
    return (
        count, total, symbols, len(lines) - len(seen), repeat_words, line_chars,
        *(shares.get(n, 0.0) for n in lengths),
    )


def repetition_columns(lengths: tuple[int, ...]) -> dict[str, str]:
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return {c: "bigint" for c in counts} | {"line_share": "double"} | {
        f"share_{n}": "double" for n in lengths
    }


def repetition(column: Column, lengths: tuple[int, ...] = LENGTHS) -> Column:
    """Struct of the repetition counts and shares of each text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with
    a word that equal an earlier line), ``n_repeat_words`` (words inside repeated 5-word windows),
    ``line_share`` (of the bytes of lines with a word, those in lines occurring more than once)
    and ``share_n`` for each n-gram length. ``lengths`` must hold 5. Missing or empty texts
    have zeros throughout.
    """
    return map_texts(column, lambda: lambda text: measure(text, lengths), repetition_columns(lengths))


def judge_repetition(df: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns of ``df``, plus the struct ``rules`` with the counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words, or with more than
    ``MAX_REPEATED_WORD_PERCENT`` percent of their words in repeated 5-word windows. ``kept`` also
    asks that no character share exceeds its limit, which falls with the n-gram's length and the
    text's. A missing text is judged as an empty one, so it fails. An input column named ``rules`` is replaced.
    """
    r = F.col("rules")
    failed = (r["n_words"] < MIN_WORDS) | (
        100 * r["n_repeat_words"] > MAX_REPEATED_WORD_PERCENT * r["n_words"]
    )
    fine = r["line_share"] <= MAX_LINE_SHARE
    for n in LENGTHS:
        least = MAX_LONG_SHARES.get(n, MAX_REPEATED_SHARE)
        allowance = F.pow(F.least(F.lit(1.0), SENTENCE_WEIGHT / F.greatest(r["n_words"], F.lit(1))), 4)
        fine = fine & (r[f"share_{n}"] <= least + (MAX_REPEATED_SHARE - least) * allowance)
    return df.withColumn("rules", repetition(F.col(text_col))).withColumn(
        "rules", r.withField("base_failed", failed).withField("kept", ~failed & fine)
    )
