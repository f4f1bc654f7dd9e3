"""Why a text is not one valid JSON value."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: A string, closed or running to the end of the text.
_STRING = re.compile(r'"[^"\\]*+(?:\\.[^"\\]*+)*+(?:"|\\?\Z)', re.DOTALL)
#: What can complete the last token: nothing, a digit, the rest of a string or of a literal.
_TOKEN_ENDS = ("", "0", '"', 'n"', '0"', '00"', '000"', '0000"', "rue", "ue", "e", "alse", "lse", "se", "ull", "ll", "l")
#: The same where a member's value is still to come, and a whole member after a comma.
_ENDS = (*_TOKEN_ENDS, *(end + ":0" for end in _TOKEN_ENDS), '"":0')


def _not_standard(constant: str) -> None:
    raise ValueError(f"{constant} is not standard JSON")


_DECODER = json.JSONDecoder(parse_constant=_not_standard, parse_int=str, parse_float=str)


def _value_end(text: str) -> int | None:
    """Where the JSON value that ``text`` starts with ends; None without one."""
    try:
        return _DECODER.raw_decode(text)[1]
    except (ValueError, RecursionError):
        return None


def _closing(text: str) -> str:
    """The brackets that close all open ones."""
    open_ones = []
    for bracket in re.findall(r"[\[\]{}]", _STRING.sub("", text)):
        if bracket in "[{":
            open_ones.append("]" if bracket == "[" else "}")
        elif open_ones:
            open_ones.pop()
    return "".join(reversed(open_ones))


def reason(line: str) -> str:
    """Why a rejected line is not a document, by the first that holds.

    * ``repeated_key``: standard JSON, but for repeated keys
    * ``truncated``: some further text would make it standard JSON
    * ``trailing_text``: a whole value with more text behind it
    * ``invalid``: anything else, also what is nested too deeply to be read
    """
    text = line.strip()
    end = _value_end(text)
    if end == len(text):
        return "repeated_key"
    closing = _closing(text)
    if any(_value_end(whole := text + more + closing) == len(whole) for more in _ENDS):
        return "truncated"
    return "invalid" if end is None else "trailing_text"


@F.arrow_udf(StringType())
def reject_reason(lines: pa.Array) -> pa.Array:
    return pa.array([reason(line.as_py()) for line in lines], pa.string())
