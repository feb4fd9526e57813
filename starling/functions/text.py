"""Column functions that clean review text.

Cleaning runs six steps in a fixed order, and the order changes the result:

1. ``expand_negation``: every literal ``n't `` (ASCII apostrophe, trailing
   space) becomes `` not ``. It is case-sensitive and runs before lower-casing,
   so ``DON'T`` is untouched and ``can't `` leaves ``ca not ``.
2. ``letters_only``: every code point other than ``A-Z``/``a-z`` becomes one
   space (digits, punctuation, accented letters, emoji, CJK, line breaks).
3. ``lowercase``.
4. ``remove_stop_words``: every maximal run of letters equal to a stop word is
   deleted; the spaces around it stay.
5. ``collapse_whitespace``: each white-space run becomes one space.
6. ``trim_text``: spaces are stripped from both ends.

Each step is a built-in Spark expression, so cleaning runs in the JVM with
no Python in the plan. ``clean_tokens_sql`` fuses the six steps
and the split into words into one SQL expression: after step 3 the text holds
only ``a-z`` and spaces, so splitting on single spaces and dropping empty
strings and stop words yields exactly the words of the six-step text.
The same SQL text drives the DataFrame operators and the cleaning stage of a
saved model.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The English stop list the classifier was designed with (the alphabetic
# entries of the common NLTK English list, in that list's order). Used only
# when no stop-word table is supplied.
DEFAULT_ENGLISH_STOP_WORDS: tuple[str, ...] = tuple(
    """
    i me my myself we our ours ourselves you your yours yourself yourselves he
    him his himself she her hers herself it its itself they them their theirs
    themselves what which who whom this that these those am is are was were be
    been being have has had having do does did doing a an the and but if or
    because as until while of at by for with about against between into through
    during before after above below to from up down in out on off over under
    again further then once here there when where why how all any both each few
    more most other some such no nor not only own same so than too very s t can
    will just don should now d ll m o re ve y ain aren couldn didn doesn hadn
    hasn haven isn ma mightn mustn needn shan shouldn wasn weren won wouldn
    """.split()
)

NEGATION_CONTRACTION = "n't "
NEGATION_EXPANSION = " not "
NON_LETTER_PATTERN = "[^a-zA-Z]"
NON_LETTER_RUN_PATTERN = "[^a-zA-Z]+"
WHITESPACE_RUN_PATTERN = r"\s+"

_WORD = re.compile(r"[a-z]+")


def usable_stop_words(words: Iterable[str], keep_words: Iterable[str] = ()) -> list[str]:
    """Distinct stop words that can match a cleaned word, sorted.

    Cleaned text holds only lower-case ASCII letters and spaces, so entries
    with capitals, blanks or apostrophes can never equal a run of letters and
    are dropped here rather than carried into every expression.
    """
    keep = set(keep_words)
    return sorted({w for w in words if w is not None and _WORD.fullmatch(w) and w not in keep})


def expand_negation(text: Column) -> Column:
    """Replace each literal ``n't `` with `` not `` (case-sensitive)."""
    return F.replace(text, F.lit(NEGATION_CONTRACTION), F.lit(NEGATION_EXPANSION))


def letters_only(text: Column) -> Column:
    """Turn every code point outside ``A-Z``/``a-z`` into one space."""
    return F.regexp_replace(text, NON_LETTER_PATTERN, " ")


def lowercase(text: Column) -> Column:
    return F.lower(text)


def stop_word_pattern(stop_words: Sequence[str]) -> str | None:
    """A regex matching any stop word as a whole run of letters."""
    words = usable_stop_words(stop_words)
    if not words:
        return None
    # Longest first keeps the alternation cheap to backtrack; the look-arounds
    # make each match a maximal run of letters, so order cannot change results.
    alternation = "|".join(sorted(words, key=lambda w: (-len(w), w)))
    return f"(?<![A-Za-z])(?:{alternation})(?![A-Za-z])"


def remove_stop_words(text: Column, stop_words: Sequence[str]) -> Column:
    """Delete whole-word stop words, leaving the surrounding spaces."""
    pattern = stop_word_pattern(stop_words)
    if pattern is None:
        return text
    return F.regexp_replace(text, pattern, "")


def collapse_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, WHITESPACE_RUN_PATTERN, " ")


def trim_text(text: Column) -> Column:
    """Strip spaces from both ends."""
    return F.trim(text)


def clean_text(text: Column, stop_words: Sequence[str]) -> Column:
    """All six cleaning steps, one after the other, as separate expressions."""
    cleaned = lowercase(letters_only(expand_negation(text)))
    return trim_text(collapse_whitespace(remove_stop_words(cleaned, stop_words)))


def concat_title_body(title: Column, body: Column) -> Column:
    """``title + ' ' + body``; a null part is skipped, both null give null."""
    return F.when(title.isNull() & body.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", title, body)
    )


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clean_tokens_sql(text_sql: str, stop_words: Sequence[str]) -> str:
    """SQL for the cleaned words of ``text_sql``, all six steps fused.

    Null text gives null. The stop-word test is an ``IN`` list, which the
    optimizer turns into a hash-set lookup.
    """
    words = usable_stop_words(stop_words)
    # A run of non-letters becomes one space: the words are the same as with
    # one space per character (empty pieces are dropped), with fewer replacements.
    letters = (
        f"lower(regexp_replace(replace({text_sql}, {_sql_string(NEGATION_CONTRACTION)}, "
        f"{_sql_string(NEGATION_EXPANSION)}), {_sql_string(NON_LETTER_RUN_PATTERN)}, ' '))"
    )
    keep = "t <> ''"
    if words:
        keep += " AND NOT t IN (" + ", ".join(_sql_string(w) for w in words) + ")"
    return f"filter(split({letters}, ' '), t -> {keep})"


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def clean_tokens(text_col: str, stop_words: Sequence[str]) -> Column:
    """Cleaned words of the named string column, as ``array<string>``."""
    return F.expr(clean_tokens_sql(quote_identifier(text_col), stop_words))


def join_words(words: Column) -> Column:
    """The cleaned text: words joined by single spaces."""
    return F.array_join(words, " ")
