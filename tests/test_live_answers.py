"""Answering with a model function, on a conversation made up for the test."""

from stagehand.plans.console_reports import generate_sql_batch
from stagehand.plans.live_answers import answer_with_model

#: Sessions that the tables don't know; they remember three answers.
A, B = -1, -2


def model(messages):
    """Fails to name a column first, repairs it when told, and answers from memory."""
    prompt, question = messages[0]["content"], messages[-1]["content"]
    if "could not run" in prompt:
        return "SELECT count(*) AS repaired FROM KE_DATA"
    if question == "again":
        assert "SELECT count(*) AS repaired" in prompt
        return "SELECT 'remembered' AS answer FROM KE_DATA"
    if question == "broken":
        raise TimeoutError("no answer in time")
    return "SELECT no_such_column FROM KE_DATA"


def unreachable(messages):
    raise AssertionError("a stored completion was asked for again")


def outcomes(df):
    return {(r["session_id"], r["turn"]): (r["final_sql"], r["final_outcome"], r["attempts"]) for r in df.collect()}


def test_repairs_remembers_and_reuses_completions(spark, tables_dir, scratch):
    rows = [(A, 1, "KE", "how many"), (A, 2, "KE", "again"), (B, 1, "KE", "broken"), (B, 2, "KE", "exit")]
    questions = spark.createDataFrame(rows, "session_id bigint, turn bigint, country_input string, question string")
    want = {
        (A, 1): ("SELECT count(*) AS repaired FROM KE_DATA", "rows", 2),
        (A, 2): ("SELECT 'remembered' AS answer FROM KE_DATA", "rows", 1),
        (B, 1): (None, None, 0),
        (B, 2): (None, None, 0),
    }
    first = answer_with_model(spark, tables_dir, questions, model, scratch)
    assert outcomes(first) == want
    assert [r[0] for r in first.where("model_error IS NOT NULL").select("model_error").collect()] == ["no answer in time"]
    # Only the failed call is made again.
    assert outcomes(answer_with_model(spark, tables_dir, questions, unreachable, scratch)) == want


def test_batch_completions_are_kept(spark, tables_dir, scratch):
    first = generate_sql_batch(spark, tables_dir, scratch)
    n = spark.read.parquet(scratch).count()
    assert n == first.count() > 0
    again = generate_sql_batch(spark, tables_dir, scratch)
    failed = first.where("model_error IS NOT NULL").count()
    assert spark.read.parquet(scratch).count() == n + failed
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, first.collect()), key=str)
