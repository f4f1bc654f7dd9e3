"""Finding whole records in damaged JSON texts."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from stagehand.schemas import KEY


def _object(pairs: list[tuple[str, object]]) -> dict[str, object]:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("a key is repeated")
    return found


def _refused(name: str) -> None:
    raise ValueError(f"{name} is not standard JSON")


#: Numbers stay text, since only their form matters here.
DECODER = json.JSONDecoder(object_pairs_hook=_object, parse_constant=_refused, parse_int=str, parse_float=str)


def records(body: str) -> Iterator[str]:
    """Texts of the whole objects with a registration number, from left to right, whatever stands around them.

    An object with a repeated key, or nested too deeply to be read, is no record, but others may stand inside it.
    Every opening bracket outside a record is tried, so the time grows with the square of the depth of a cut-off object.
    """
    at = body.find("{")
    while at >= 0:
        try:
            found, end = DECODER.raw_decode(body, at)
            whole = found.get(KEY) is not None
        except (ValueError, RecursionError):
            whole = False
        if whole:
            yield body[at:end]
        at = body.find("{", end if whole else at + 1)


@F.arrow_udf(ArrayType(StringType()))
def whole_records(bodies: pa.Array) -> pa.Array:
    return pa.array([[*records(b.as_py() or "")] for b in bodies], pa.list_(pa.string()))
