"""Text rules of the question console, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() removes Unicode white space; (?U) makes \s match the same class.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def extract_sql(reply: Column) -> Column:
    """The SQL statement in a model reply, by the console's fixed text rule.

    Code fences ('```sql', then '```') are removed. The statement is the
    shortest text from the first 'select' (any case, even inside a word) with at
    least one more character up to the first following ';'; without a ';', up to
    the end; trimmed. No 'select' gives NULL. Quotes, comments and a leading WITH
    are not understood.
    """
    text = strip(F.replace(F.replace(reply, F.lit("```sql"), F.lit("")), F.lit("```"), F.lit("")))
    around = F.split(text, "(?i)select", 2)
    statement = F.substr(text, F.char_length(around[0]) + 1)
    # The word has six letters, one more character belongs to the statement whatever it is.
    end = F.locate(";", statement, 8)
    return F.when(F.size(around) == 2, strip(F.when(end > 0, F.left(statement, end)).otherwise(statement)))


def memory_limit(memory_input: Column, default: int = 3) -> Column:
    """How many results a session remembers: a base-10 integer with optional sign and padding, else ``default``."""
    ok = memory_input.rlike(r"^\s*[+-]?[0-9]+\s*$")
    parsed = F.when(ok, strip(memory_input).try_cast("bigint"))
    return F.coalesce(parsed, F.lit(default).cast("bigint"))


def console_kind(text: Column) -> Column:
    """'exit', 'change' or 'question' for a stripped console input (NULL stays NULL)."""
    low = F.lower(text)
    return F.when(text.isNull(), F.lit(None).cast("string")).when(low == "exit", "exit").when(
        low == "change", "change"
    ).otherwise("question")


def country_code(country_input: Column) -> Column:
    """The country code as typed, stripped and upper-cased."""
    return F.upper(strip(country_input))
