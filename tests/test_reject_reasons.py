import pytest

from stagehand.functions.reject_reasons import reason

# Lines that were broken on purpose for this test.
LINES = {
    "repeated_key": ['{"a":1,"a":2}', ' {"x":{"b":1,"\\u0062":2}} '],
    "truncated": ["12e", "[{},", "-", "tru", '"x', '{"a', '{"a\\', '{"a":"\\u1', '{"a":1,', '{"a"', '{"a":', '{"a":{"b":[1,{"c":"]"', '{"a":1,"a":2,'],
    "trailing_text": ["{},", "{} {}", "2025-03-01", '{"a":1}}', '"a"b', "01"],
    "invalid": ["nope", '{"a":NaN}', "[1}", '{"a" 1', "[,", "{a:1}", "-Infinity", "[" * 100_000 + "}"],
}


@pytest.mark.parametrize("expected, line", [(r, line) for r, lines in LINES.items() for line in lines])
def test_first_reason_that_holds(expected, line):
    assert reason(line) == expected
