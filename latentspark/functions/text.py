"""Column expressions for file labels, lines, tokens and terms.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors; none calls back into Python.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, functions as F

# A token is a maximal run of letters or digits; a single apostrophe
# (ASCII or right single quote) or hyphen between two such characters joins
# runs into one token ("don't", "fixed-length").
TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:['’-][\p{L}\p{N}]+)*"
# A possessive ending cut from a token ("river's" -> "river").
POSSESSIVE_PATTERN = r"['’]s$"
# An index term: three or more letters and nothing else.
TERM_PATTERN = r"^\p{L}{3,}\z"
# Runs of three or more letters, the plain tokenizer of the shared documents.
LETTER_RUN_PATTERN = r"\p{L}{3,}"
# White space a line may end with (Unicode aware, plus ASCII separators).
TRAILING_SPACE_PATTERN = r"(?U)[\s\x1c-\x1f]+$"


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """Spark ML's default English stop-word list (181 words in Spark 4)."""
    from pyspark.ml.feature import StopWordsRemover
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def file_stem(name: Column) -> Column:
    """A file name without its last extension.

    A name with no '.', or whose only '.' leads it (".profile"), is its own stem.
    """
    stem = F.regexp_extract(name, r"(?s)^(.+)\.[^.]*$", 1)
    return F.when(stem == "", name).otherwise(stem)


def flatten_newlines(text: Column) -> Column:
    """Each line feed becomes one space; carriage returns stay."""
    return F.translate(text, "\n", " ")


def split_lines(content: Column) -> Column:
    """Lines split at line feeds; a final line feed starts no extra line.

    Empty content gives an empty array.
    """
    body = F.regexp_replace(content, r"\n\z", "")
    return F.when(content == "", F.array().cast("array<string>")).otherwise(
        F.split(body, "\n", -1))


def split_words(line: Column) -> Column:
    """Words of a line split at single spaces, keeping case.

    Trailing white space is removed first, so trailing empty words vanish
    while leading and inner empty words stay; a blank line gives [''].
    """
    trimmed = F.regexp_replace(line, TRAILING_SPACE_PATTERN, "")
    return F.split(trimmed, " ", -1)


def whitespace_tokens(text: Column) -> Column:
    """Lower-cased tokens split at every single ASCII white-space character.

    Leading and inner empty tokens are kept, trailing ones dropped, and an
    empty (or all-blank) text gives [] - the behaviour of a simple
    split-on-whitespace tokenizer.
    """
    lowered = F.lower(text)
    body = F.regexp_replace(lowered, r"[ \t\n\x0B\f\r]+\z", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.split(body, r"[ \t\n\x0B\f\r]", -1))


def word_tokens(text: Column) -> Column:
    """Word tokens in text order, possessive endings cut off, case kept."""
    raw = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)
    # Few words end in "s", and only those are searched for a possessive ending.
    return F.transform(raw, lambda t: F.when(t.endswith("s"), F.regexp_replace(t, POSSESSIVE_PATTERN, "")).otherwise(t))


def is_term(word: Column) -> Column:
    """True for three or more letters and nothing else."""
    return word.rlike(TERM_PATTERN)


def is_stop_word(word: Column) -> Column:
    """True for words of the default English stop list, ignoring case."""
    return F.lower(word).isin(list(english_stop_words()))


def letter_runs(text: Column) -> Column:
    """Lower-cased runs of three or more letters."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))),
                                F.lit(LETTER_RUN_PATTERN), 0)
