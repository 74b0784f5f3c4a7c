"""Column expressions for formatting text."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    collect_list,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    when,
)

from marketsift.functions import ColumnOrName, as_column

# Patterns for line breaks and for trailing characters to strip from headlines.
_LINE_BREAK = r"(?:\r\n|[\n\r\x0B\f\x1C-\x1E\x85\u2028\u2029])"
_TRAILING_CHAR = r"[\p{IsWhite_Space}.\-–—]"


def fill_template(template: str, **values: ColumnOrName) -> Column:
    """Fill a template's ``{name}`` placeholders, defaulting to columns with the same names.

    Returns null if any value is null, so that ``concat_ws`` omits the passage.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(as_column(values.get(name, name)).cast("string"))
    return concat(*parts)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def fill_null(text: ColumnOrName, default: str) -> Column:
    """Replace null with a default string."""
    return coalesce(text, lit(default))


def format_fixed_point(
    value: ColumnOrName, decimals: int, signed: bool = False
) -> Column:
    """Format a number without thousands separators; ``signed`` adds a plus to positive values."""
    digits = "0." + "0" * decimals
    pattern = f"+{digits};-{digits}" if signed else digits
    return call_function("format_number", as_column(value), lit(pattern))


def percentage(share: ColumnOrName, signed: bool = False) -> Column:
    """Format a fraction as a percentage with two decimal places."""
    return concat(format_fixed_point(as_column(share) * 100, 2, signed), lit("%"))


def snippet(text: ColumnOrName, max_length: int) -> Column:
    """Truncate text to ``max_length`` code points, appending an ellipsis if truncated."""
    truncated = concat(substring(text, 1, max_length), lit("…"))
    return when(length(text) > max_length, truncated).otherwise(as_column(text))


def indent(text: ColumnOrName, prefix: str) -> Column:
    """Prefix every line, normalize line breaks to LF and drop one trailing line break."""
    body = regexp_replace(text, _LINE_BREAK + r"\z", "")
    return concat(lit(prefix), array_join(split(body, _LINE_BREAK), "\n" + prefix))


def clean_headline(title: ColumnOrName) -> Column:
    """Strip trailing whitespace, periods and dashes so a title can be embedded in a sentence."""
    # The lookbehind limits matching to one attempt per run of these characters, keeping it linear.
    return regexp_replace(title, rf"(?<!{_TRAILING_CHAR}){_TRAILING_CHAR}++\z", "")


def words(text: ColumnOrName, min_length: int = 1) -> Column:
    """Tokenize text into lowercase letter sequences; null text returns an empty array."""
    pattern = lit(rf"\p{{L}}{{{min_length},}}")
    return regexp_extract_all(lower(fill_null(text, "")), pattern, 0)


def concat_ordered(
    text: ColumnOrName, sort_key: ColumnOrName, separator: str
) -> Column:
    """Aggregate: concatenate a small group's non-null strings in sort key order; null if none."""
    text = as_column(text)
    entries = collect_list(when(text.isNotNull(), struct(sort_key, text.alias("text"))))
    return when(size(entries) > 0, array_join(sort_array(entries)["text"], separator))
