"""The question console's checks and memory, on rows made up for the test."""

import pytest

from stagehand.plans import questions as Q


@pytest.fixture(scope="module")
def tables():
    def registry(session):
        return session.createDataFrame([("A", 2020), ("B", 2021)], "name string, year int")

    return {"KE_DATA": registry, "KE_ANALYSIS": registry}


STATEMENTS = [
    ("SELECT trim(BOTH 'x' FROM name) n, extract(YEAR FROM DATE'2020-01-01') y FROM KE_DATA", "ok", "rows"),
    ("SELECT replace(name, 'A', 'B') FROM KE_DATA WHERE year > 2030;", "ok", "empty"),
    ("SELECT * FROM `KE_ANALYSIS`", "other_table", "rejected"),
    ("SELECT * FROM KE_DATA a, KE_ANALYSIS b", "other_table", "rejected"),
    ("SELECT reflect('java.lang.System', 'exit', 1) FROM KE_DATA", "unsafe_function", "rejected"),
    ("SELECT `reflect`('java.lang.Math', 'abs', -1) FROM KE_DATA", "unsafe_function", "rejected"),
    ("SELECT name FROM KE_DATA ORDER BY java_method /* spaced */ ('java.lang.Math', 'abs', -1)", "unsafe_function", "rejected"),
    ("SELECT try_reflect('java.lang.Math', 'abs', -1) FROM KE_DATA", "unsafe_function", "rejected"),
    ("SELECT system.builtin.reflect('java.lang.Math', 'abs', -1) FROM KE_DATA", "ok", "error"),  # Spark finds no such name
    ("WITH c AS (SELECT Reflect('java.lang.Math', 'abs', -1) x) SELECT * FROM KE_DATA WHERE year IN (SELECT x FROM c)", "unsafe_function", "rejected"),
    ("SELECT name FROM KE_DATA WHERE EXISTS (SELECT input_file_name())", "unsafe_function", "rejected"),
    ("SELECT 'reflect(' FROM KE_DATA", "ok", "rows"),
    ("DROP TABLE KE_DATA", "not_a_query", "rejected"),
    ("SELECT no_such FROM KE_DATA", "ok", "error"),
]


def test_statements_are_judged_before_they_run(spark, tables):
    asked = spark.createDataFrame([("KE_DATA", s, True) for s, _, _ in STATEMENTS], "table_name string, sql string, capped boolean")
    got = {r["sql"]: r for r in Q.run_statements(spark, asked, tables).collect()}
    assert {s: (got[s]["verdict"], got[s]["status"]) for s, _, _ in STATEMENTS} == {s: (v, o) for s, v, o in STATEMENTS}
    assert len(got["SELECT no_such FROM KE_DATA"]["error"].splitlines()) > 1  # the whole message
    assert not spark.catalog.tableExists("KE_DATA")  # nothing is left in the caller's session


def test_cap_applies_unless_rows_were_asked_for(spark, tables):
    asked = spark.createDataFrame(
        [("KE_DATA", "SELECT * FROM KE_DATA", True), ("KE_DATA", "SELECT * FROM KE_DATA", False)],
        "table_name string, sql string, capped boolean",
    )
    rows = Q.run_statements(spark, asked, tables, cap=1).collect()
    assert {r["capped"]: r["n_rows"] for r in rows} == {True: 1, False: 2}


def test_periods_are_no_row_limits(spark):
    questions = [("new in the last 5 years", False), ("the last 5 businesses", True), ("top 3", True), ("how many?", False)]
    df = spark.createDataFrame(questions, "q string, expected boolean").selectExpr("q", "expected", "'SELECT 1' AS sql")
    rows = df.select("expected", Q.limit_requested(df["q"], df["sql"]).alias("got")).collect()
    assert all(r["got"] == r["expected"] for r in rows)


@pytest.mark.parametrize("limit, expected", [("0", [[], [], [], []]), ("1", [[], [], ["b"], ["c"]]), ("9", [[], [], ["b"], ["b", "c"]])])
def test_memory_holds_earlier_answers_only(spark, limit, expected):
    turns = spark.createDataFrame(
        [(1, 1, "a", "s", "p", False), (1, 2, "b", "s", "p", True), (1, 3, "c", "s", "p", True), (1, 4, "d", "s", "p", True)],
        "session_id bigint, turn bigint, text string, final_sql string, preview string, remembered boolean",
    )
    sessions = spark.createDataFrame([(1, limit)], "session_id bigint, memory_input string")
    rows = Q.with_memory(turns, sessions).orderBy("turn").collect()
    assert [[m["question"] for m in r["memory"]] for r in rows] == expected


def test_repair_prompt_has_the_whole_error(spark):
    failed = spark.createDataFrame([("SELECT x", "line one\nline two", "KE_DATA", "name STRING")], "sql string, error_text string, table_name string, schema_text string")
    text = Q.repair_prompt(failed).first()["repair_messages"][0]["content"]
    assert "line one\nline two" in text and "SELECT x" in text and "name STRING" in text


def test_a_short_answer_is_counted_as_it_is_fetched(spark, tables, monkeypatch):
    def again(_):
        raise RuntimeError("the query ran again")

    monkeypatch.setattr(type(spark.range(1)), "count", again)
    sandbox = Q.Sandbox(spark, tables)
    got = Q._run_one(sandbox, "KE_DATA", "SELECT explode(sequence(1, 20)) n FROM KE_DATA", None, True)
    assert got[1:3] == ("rows", 40) and len(got[4].splitlines()) == Q.PREVIEW_ROWS


def test_similar_statements_run_in_one_job_and_fail_alone(spark, monkeypatch):
    collected = []
    collect = type(spark.range(1)).collect
    monkeypatch.setattr(type(spark.range(1)), "collect", lambda df: collected.append(df) or collect(df))
    table = {"KE_DATA": lambda session: session.range(300).selectExpr("id", "id % 7 AS part")}
    counts = [f"SELECT part, count(*) n FROM KE_DATA GROUP BY part ORDER BY part LIMIT {k}" for k in range(1, 9)]
    schema = "table_name string, sql string, capped boolean"

    def outcomes(statements):
        rows = Q.run_statements(spark, spark.createDataFrame([("KE_DATA", s, False) for s in statements], schema), table)
        return {r["sql"]: r for r in collect(rows)}

    got = outcomes(counts)
    assert len(collected) == 1
    assert [got[s]["n_rows"] for s in counts] == [1, 2, 3, 4, 5, 6, 7, 7]
    assert got[counts[1]]["preview"] == '{"part":0,"n":43}\n{"part":1,"n":43}'

    failing = "SELECT sum(CAST('x' || id AS INT)) FROM KE_DATA"
    got = outcomes([*counts, failing, "SELECT id FROM KE_DATA ORDER BY id"])
    assert got[failing]["status"] == "error" and "CAST_INVALID_INPUT" in got[failing]["error"]
    assert [got[s]["n_rows"] for s in counts] == [1, 2, 3, 4, 5, 6, 7, 7]
    assert got["SELECT id FROM KE_DATA ORDER BY id"]["n_rows"] == 300


def test_plans_of_statements_that_differ_in_their_limit_are_read_once(spark, tables, monkeypatch):
    read = []
    monkeypatch.setattr(Q, "expressions_of", lambda query, f=Q.expressions_of: read.append(query) or f(query))
    sandbox = Q.Sandbox(spark, tables)
    assert {sandbox.plan("KE_DATA", f"SELECT name FROM KE_DATA LIMIT {k}")[0] for k in range(5)} == {"ok"}
    assert len(read) == 1
    unsafe = "SELECT reflect('java.lang.Math', 'abs', -1) FROM KE_DATA LIMIT {}"
    assert [sandbox.plan("KE_DATA", unsafe.format(k))[0] for k in (1, 2)] == ["unsafe_function"] * 2


def test_statements_that_differ_in_their_last_limit_run_once(spark, monkeypatch):
    ran = []
    monkeypatch.setattr(Q, "_results", lambda queries, f=Q._results: ran.extend(queries) or f(queries))
    table = {"KE_DATA": lambda session: session.range(300)}
    limited = {f"SELECT id FROM KE_DATA ORDER BY id LIMIT {k}{end}": k for k in (0, 2, 7, 150) for end in ("", ";")}
    others = {
        "SELECT id FROM KE_DATA ORDER BY id": 300,
        "SELECT id FROM KE_DATA ORDER BY id -- LIMIT 5": 300,
        "SELECT id FROM KE_DATA WHERE id IN (SELECT id FROM KE_DATA LIMIT 3)": 3,
    }
    asked = spark.createDataFrame([("KE_DATA", s, False) for s in limited | others], "table_name string, sql string, capped boolean")
    got = {r["sql"]: r for r in Q.run_statements(spark, asked, table).collect()}
    assert {s: r["n_rows"] for s, r in got.items()} == limited | others
    assert got["SELECT id FROM KE_DATA ORDER BY id LIMIT 2"]["preview"] == '{"id":0}\n{"id":1}'
    assert got["SELECT id FROM KE_DATA ORDER BY id LIMIT 0"]["status"] == "empty"
    assert len(ran) <= 1 + len(others)


def test_variants_of_a_failing_statement_have_their_own_outcomes(spark):
    table = {"KE_DATA": lambda session: session.range(0, 300, 1, 1)}
    sql = "SELECT CAST(if(id > 20, 'x', '1') AS INT) n FROM KE_DATA LIMIT {}"
    asked = spark.createDataFrame([("KE_DATA", sql.format(k), False) for k in (3, 50)], "table_name string, sql string, capped boolean")
    got = {r["sql"]: r["status"] for r in Q.run_statements(spark, asked, table).collect()}
    assert got == {sql.format(3): "rows", sql.format(50): "error"}
