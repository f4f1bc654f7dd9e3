"""Answering logged questions as Spark jobs: the console's steps over a whole question log.

Per logged turn: classify the input, route it to ``<CC>_DATA``, build the
model messages (rules, table, schema text, remembered results), take the
model's completion, extract the SQL, check it, run it, repair once on failure
and remember successful non-empty answers. The table of recorded replies
stands in for the model, so completions do not depend on
prompts and all turns can be answered at once, with each session's memory
then derived by ordered window steps.

Generated statements run through ``spark.sql`` on the driver, because only the
driver can plan SQL; statements that differ only in their limit run once, similar ones run
in one distributed job, and only row counts and five-row previews come back.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import groupby, islice

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.functions import text as T
from stagehand.plans.console_reports import (
    classify_inputs,
    column_catalog,
    questions_log,
    replies_log,
    route,
    schema_texts,
)
from stagehand.session import scratch_path, stored
from stagehand.sources.tables import read_table

DEFAULT_ROW_CAP = 50
PREVIEW_ROWS = 5
#: Rows of an answer that are fetched at once. Answers with fewer are counted by that, longer ones by a second job.
FETCHED_ROWS = 100

# What the model is told. A statement is planned by Spark in a session that holds this
# one table, so these are the conditions under which an answer can run at all.
GENERATION_PROMPT = """Turn the user's question into one query for Apache Spark SQL.
The query runs in a session where {table} is the only table; its typed columns are listed under "Columns".
It is planned as a subquery, so it has to start with SELECT and may not change data or settings.
Unless the question names a number of rows, {cap} rows are shown.
The answer is executed as it stands: send the bare statement."""

REPAIR_PROMPT = """Spark could not run this query on {table}:

{sql}

It reported:

{error}

Columns:
{schema}

Send a corrected statement that Spark can plan as a subquery on {table} alone, and nothing else."""

# Host column types of the catalog and the Spark types used for tables that are
# described but hold no rows here.
HOST_TYPES = [
    (r"^(VAR)?CHAR|^STRING|^TEXT", "string"),
    (r"^NUMBER\(\d+,\s*0\)|^NUMBER$|^INT", "decimal(38,0)"),
    (r"^NUMBER|^DECIMAL|^FLOAT|^DOUBLE", "double"),
    (r"^BOOLEAN", "boolean"),
    (r"^DATE", "date"),
    (r"^TIMESTAMP", "timestamp_ntz"),
    (r"^VARIANT|^OBJECT|^ARRAY", "string"),
]

#: Expressions that reach outside the query: Java methods, functions of the session's owner, names of files.
UNSAFE_EXPRESSIONS = {"CallMethodViaReflection", "ScalaUDF", "PythonUDF", "PythonUDAF", "InputFileName"}
_LIMIT = r"(?i)\blimit\s+\d+"
_PERIOD = r"(?!\s*(years?|months?|weeks?|days?|hours?|minutes?))"
_ASKED_ROWS = rf"(?i)\b(top|first|last|latest|limit|newest|oldest)\s+\d+\b{_PERIOD}|\b\d+\s+(rows|results|records|businesses)\b"
#: Statements planned between two writes of their outcomes, and variants of one that are kept together.
STATEMENT_BATCH = 200
#: Statements that run in one job at most.
JOB_STATEMENTS = 25
#: A statement's own limit. Without remarks, a limit at the very end belongs to the whole statement.
LAST_LIMIT = re.compile(r"(?is)^(?!.*(?:--|/\*))(.*\S)\s+limit\s+(\d{1,9})\s*;?\s*$")
#: Words of statements that need all rows of their table before they give any. They decide only what runs together.
WHOLE_TABLE = r"(?i)\b(by|distinct|join|over|count|sum|avg|min|max)\b"


# ------------------------------------------------------------------ tables


def country_tables(warehouse: str, catalog: DataFrame) -> dict[str, Callable[[SparkSession], DataFrame]]:
    """The country tables a generated query may use: by name, what opens each in a session.

    ``KE_DATA`` is the curated registry, ``KE_ANALYSIS`` its analysis copy and
    ``KE_RAW_JSON`` the raw table. Other described tables have no rows here and
    are empty tables with their described columns.
    """
    tables = {
        "KE_DATA": partial(read_table, warehouse=warehouse, name="registry"),
        "KE_ANALYSIS": partial(read_table, warehouse=warehouse, name="registry_analysis"),
        "KE_RAW_JSON": partial(read_table, warehouse=warehouse, name="raw_docs"),
    }
    described = catalog.select("table_name", "position", "column_name", "data_type").collect()
    by_table: dict[str, list] = {}
    for r in described:
        by_table.setdefault(r["table_name"], []).append(r)
    for name, cols in by_table.items():
        if name in tables:
            continue
        ddl = ", ".join(f"`{c['column_name']}` {_spark_type(c['data_type'])}" for c in sorted(cols, key=lambda c: c["position"]))
        tables[name] = partial(SparkSession.createDataFrame, data=[], schema=ddl)
    return tables


def _spark_type(host: str) -> str:
    for pattern, spark_type in HOST_TYPES:
        if re.search(pattern, host.upper()):
            return spark_type
    return "string"


# ------------------------------------------------------------- safety check


def expressions_of(query: DataFrame) -> set[str]:
    """Class names of all operators and expressions in a query's analysed plan, subqueries included. Nothing runs."""
    return set(re.findall(r'"class":"[^"]*?([\w$]+)"', query._jdf.queryExecution().analyzed().toJSON()))


class Sandbox:
    """A Spark session of its own for each routed table, which is the only one that its queries find.

    The caller's session keeps its settings and views. Tables of a shared catalog
    stay reachable by their full names; run generated SQL where there are none.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, Callable[[SparkSession], DataFrame]]):
        self.sessions = {}
        self._unsafe: dict[tuple[str, str], bool] = {}
        for name, opened in tables.items():
            session = spark.newSession()
            session.conf.set("spark.sql.runSQLOnFiles", "false")
            session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
            opened(session).createOrReplaceTempView(name)
            self.sessions[name] = session

    def plan(self, table: str, sql: str) -> tuple[str, DataFrame | None, str | None]:
        """``(verdict, query, error)``; only a statement with the verdict 'ok' may run.

        Spark's own analysis decides: 'not_a_query' for what can't stand as a subquery,
        'other_table' for tables that the session lacks. A query that fails for another
        reason, such as a wrong column, is accepted and has its error. Functions that
        reach outside are looked for in the analysed plan, so their spelling doesn't matter.
        """
        text = re.sub(r";\s*$", "", sql.strip())
        try:
            query = self.sessions[table].sql(f"SELECT * FROM (\n{text}\n)")
            if self._is_unsafe(table, text, query):
                return "unsafe_function", None, None
            return "ok", query, None
        except ParseException as e:
            return "not_a_query", None, str(e)
        except AnalysisException as e:
            missing = (e.getCondition() or "").startswith("TABLE_OR_VIEW_NOT_FOUND")
            return "other_table" if missing else "ok", None, str(e)

    def _is_unsafe(self, table: str, text: str, query: DataFrame) -> bool:
        """Whether the plan reaches outside. Reading a plan is slow; statements that differ only in their limit have the same expressions."""
        shape = table, re.sub(_LIMIT, "limit", text)
        unsafe = self._unsafe.get(shape)
        if unsafe is None:
            if len(self._unsafe) >= STATEMENT_BATCH:
                self._unsafe.clear()
            unsafe = self._unsafe[shape] = bool(expressions_of(query) & UNSAFE_EXPRESSIONS)
        return unsafe


def limit_requested(question: Column, sql: Column) -> Column:
    """True when the question or its SQL asks for a number of rows."""
    return F.coalesce(sql.rlike(_LIMIT), F.lit(False)) | F.coalesce(question.rlike(_ASKED_ROWS), F.lit(False))


# --------------------------------------------------------------- execution


OUTCOMES = (
    "table_name string, sql string, capped boolean, verdict string, status string, n_rows bigint, "
    "columns array<string>, preview string, error string"
)


def run_statements(
    spark: SparkSession, statements: DataFrame, tables: dict[str, Callable[[SparkSession], DataFrame]], cap: int | None = DEFAULT_ROW_CAP,
    parallelism: int = 8, execute: bool = True,
) -> DataFrame:
    """Judge each distinct (table_name, sql, capped) statement once, run it if accepted, and record its outcome.

    Columns added: ``verdict`` (see :class:`Sandbox`), ``status`` ('rows', 'empty',
    'error', or 'rejected' for what never ran), ``n_rows``, ``columns``, ``preview``
    (first five rows as JSON lines) and ``error``, the whole message. With ``capped``
    true the result is limited to ``cap`` rows. Without ``execute`` accepted
    statements are only planned. Outcomes are appended to a table batch by batch, so
    the driver never holds more than one batch. Statements that differ only in their last
    limit run once, with the greatest of these limits: the others' answers are its first rows.
    """
    sandbox = Sandbox(spark, tables)
    path = scratch_path(spark, "outcomes")
    spark.createDataFrame([], OUTCOMES).write.parquet(path)
    # In this order statements that differ little are neighbours, and run in one job.
    distinct = statements.select("table_name", "sql", "capped").where("sql IS NOT NULL").distinct().sort("table_name", "capped", "sql")
    alike = groupby(distinct.toLocalIterator(), lambda r: (r["table_name"], r["capped"], _without_limit(r["sql"])[0]))
    families = (Family(part, cap) for _, rows in alike for part in iter(lambda rows=rows: list(islice(rows, STATEMENT_BATCH)), []))
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        while batch := list(islice(families, STATEMENT_BATCH)):
            groups = _groups(batch) if execute else [[f] for f in batch]
            done = pool.map(lambda g: _run_together(sandbox, [f.widest for f in g], execute), groups)
            widest = [(f, outcome) for g, outcomes in zip(groups, done, strict=True) for f, outcome in zip(g, outcomes, strict=True)]
            rows = [row for rows in pool.map(lambda w: w[0].outcomes(sandbox, w[1], execute), widest) for row in rows]
            spark.createDataFrame(rows, OUTCOMES).write.mode("append").parquet(path)
    return spark.read.schema(OUTCOMES).parquet(path)


def _without_limit(sql: str) -> tuple[str, int | None]:
    """A statement without its last limit, and that limit."""
    found = LAST_LIMIT.match(sql)
    return (found[1], int(found[2])) if found else (sql, None)


class Family:
    """Statements that are equal but for their last limit. ``widest`` is the (table, sql, cap) with the greatest one."""

    def __init__(self, statements: list[Row], cap: int | None):
        self.statements = statements
        self.limits = [_without_limit(r["sql"])[1] for r in statements]
        self.first = max(range(len(statements)), key=lambda i: self.limits[i] or 0)
        self.cap = cap if statements[0]["capped"] else None
        self.widest = self._run(self.first)

    def _run(self, i: int) -> tuple[str, str, int | None]:
        return self.statements[i]["table_name"], self.statements[i]["sql"], self.cap

    def outcomes(self, sandbox: Sandbox, widest: tuple, execute: bool) -> list[tuple]:
        """Each statement with its outcome, given that of the widest one. If that failed, the others run themselves, for their own messages."""
        verdict, status, n, columns, preview, error = widest
        rows = []
        for i, (r, limit) in enumerate(zip(self.statements, self.limits, strict=True)):
            if i == self.first or (error is None and n is None):
                outcome = widest
            elif error is not None:
                outcome = _run_together(sandbox, [self._run(i)], execute)[0]
            else:
                kept = min(n, limit)
                outcome = verdict, "rows" if kept else "empty", kept, columns, "\n".join(preview.split("\n")[:kept]), None
            rows.append((*r, *outcome))
        return rows


def _groups(families: list[Family]) -> list[list[Family]]:
    """Which statements run in one job: neighbours on one table that need all of its rows.

    Spark then computes what they have in common, such as equal aggregates, once. Others stop
    after their first rows and run alone.
    """
    alone, whole = [], {}
    for f in families:
        table, sql, _ = f.widest
        if re.search(WHOLE_TABLE, sql):
            whole.setdefault(table, []).append(f)
        else:
            alone.append([f])
    return [rows[k : k + JOB_STATEMENTS] for rows in whole.values() for k in range(0, len(rows), JOB_STATEMENTS)] + alone


def _run_one(sandbox: Sandbox, table: str, sql: str, cap: int | None, execute: bool) -> tuple:
    return _run_together(sandbox, [(table, sql, cap)], execute)[0]


def _run_together(sandbox: Sandbox, statements: list[tuple[str, str, int | None]], execute: bool) -> list[tuple]:
    """The outcome of each (table, sql, cap)."""
    plans = [sandbox.plan(table, sql) for table, sql, _ in statements]
    queries = {i: q if cap is None else q.limit(cap) for i, ((_, q, _), (_, _, cap)) in enumerate(zip(plans, statements, strict=True)) if q is not None}
    results = _results(queries) if execute and queries else {}
    return [_outcome(*plan, results.get(i)) for i, plan in enumerate(plans)]


def _results(queries: dict[int, DataFrame]) -> dict[int, tuple[int, list[str]] | Exception]:
    """Number of rows and the first of them as JSON, or the error that stopped the query."""
    try:
        lines = [q.select(F.lit(i).alias("i"), F.to_json(F.struct("*")).alias("j")).limit(FETCHED_ROWS) for i, q in queries.items()]
        first: dict[int, list[str]] = {i: [] for i in queries}
        for r in reduce(DataFrame.unionAll, lines).collect():
            first[r["i"]].append(r["j"])
        return {i: (q.count() if len(first[i]) == FETCHED_ROWS else len(first[i]), first[i][:PREVIEW_ROWS]) for i, q in queries.items()}
    except Exception as e:  # a failure at run time is an outcome of its statement alone
        if len(queries) == 1:
            return dict.fromkeys(queries, e)
        ids = list(queries)
        halves = ids[: len(ids) // 2], ids[len(ids) // 2 :]
        return _results({i: queries[i] for i in halves[0]}) | _results({i: queries[i] for i in halves[1]})


def _outcome(verdict: str, query: DataFrame | None, error: str | None, result: tuple[int, list[str]] | Exception | None) -> tuple:
    if verdict != "ok":
        return verdict, "rejected", None, None, None, error or verdict
    if query is None:
        return verdict, "error", None, None, None, error
    if result is None:
        return verdict, None, None, query.columns, None, None
    if isinstance(result, Exception):
        return verdict, "error", None, None, None, str(result).strip() or type(result).__name__
    n, first = result
    return verdict, "rows" if n else "empty", n, query.columns, "\n".join(first), None


# --------------------------------------------------------------- the turns


def answer_turns(
    spark: SparkSession, warehouse: str, cap: int | None = DEFAULT_ROW_CAP, questions: DataFrame | None = None,
    replies: DataFrame | None = None,
) -> DataFrame:
    """Every logged input with its routing, generated SQL, outcome, repair and memory flag.

    One row per distinct (session_id, turn). Columns include ``kind``,
    ``status`` (routing), ``sql``, ``safety``, ``outcome`` (attempt 1),
    ``repair_sql``, ``repair_outcome``, ``final_sql``, ``final_outcome``,
    ``attempts``, ``n_rows``, ``preview``, ``error`` and ``remembered``. ``questions``
    and ``replies`` default to the logged ones.
    """
    catalog = column_catalog(spark, warehouse)
    schemas = schema_texts(catalog)
    if questions is None:
        questions = questions_log(spark, warehouse)
    q = route(classify_inputs(questions.dropDuplicates(["session_id", "turn"])), schemas)
    if replies is None:
        replies = replies_log(spark, warehouse)
    replies = replies.withColumn("sql", T.extract_sql(F.col("reply")))
    r1 = replies.where(F.col("attempt") == 1).select(
        "session_id", "turn", F.col("reply").alias("response"), F.col("error").alias("model_error"), "sql"
    )
    r2 = replies.where(F.col("attempt") == 2).select(
        "session_id", "turn", F.col("reply").alias("repair_response"), F.col("error").alias("repair_model_error"),
        F.col("sql").alias("repair_sql"),
    )
    asked = (F.col("kind") == "question") & (F.col("status") == "ok")
    turns = q.join(r1, ["session_id", "turn"], "left").join(r2, ["session_id", "turn"], "left")
    turns = turns.withColumn("sql", F.when(asked, F.col("sql"))).withColumn("capped", ~limit_requested(F.col("text"), F.col("sql")))
    turns = stored(turns, "turns")

    # A rejected statement counts as failed, so its one repair is tried; that is judged and capped alike.
    tables = country_tables(warehouse, catalog)
    outcomes1 = run_statements(spark, turns.where(asked), tables, cap)
    o1 = outcomes1.select(
        "table_name", "sql", "capped", F.col("verdict").alias("_verdict"),
        F.when(F.col("status") == "rejected", "error").otherwise(F.col("status")).alias("outcome"),
        F.col("n_rows").alias("n_rows_1"), F.col("preview").alias("preview_1"), F.col("error").alias("error_1"),
    )
    with1 = turns.join(o1, ["table_name", "sql", "capped"], "left").withColumn(
        "safety", F.when(asked, F.coalesce("_verdict", F.lit("no_sql")))
    ).drop("_verdict")
    needs_repair = (F.col("outcome") == "error") & F.col("repair_sql").isNotNull()
    with1 = with1.withColumn("repair_capped", ~limit_requested(F.col("text"), F.col("repair_sql")))
    second = with1.where(needs_repair).select(
        "table_name", F.col("repair_sql").alias("sql"), F.col("repair_capped").alias("capped")
    )
    outcomes2 = run_statements(spark, second, tables, cap)
    o2 = outcomes2.select(
        "table_name", F.col("sql").alias("repair_sql"), F.col("capped").alias("repair_capped"),
        F.when(F.col("status") == "rejected", "error").otherwise(F.col("status")).alias("repair_outcome"),
        F.col("n_rows").alias("n_rows_2"), F.col("preview").alias("preview_2"), F.col("error").alias("error_2"),
    )
    both = with1.join(o2, ["table_name", "repair_sql", "repair_capped"], "left").withColumn(
        "repair_outcome", F.when(needs_repair, F.col("repair_outcome"))
    )
    repaired = F.col("repair_outcome").isNotNull()
    out = both.select(
        "*",
        F.when(repaired, F.col("repair_sql")).otherwise(F.col("sql")).alias("final_sql"),
        F.when(repaired, F.col("repair_outcome")).otherwise(F.col("outcome")).alias("final_outcome"),
        F.when(repaired, 2).when(F.col("outcome").isNotNull(), 1).otherwise(0).alias("attempts"),
        F.when(repaired, F.col("n_rows_2")).otherwise(F.col("n_rows_1")).alias("n_rows"),
        F.when(repaired, F.col("preview_2")).otherwise(F.col("preview_1")).alias("preview"),
        F.when(repaired, F.col("error_2")).otherwise(F.col("error_1")).alias("error"),
    )
    return (
        out.withColumn("remembered", F.coalesce(F.col("final_outcome") == "rows", F.lit(False)))
        .withColumnRenamed("n_rows_1", "first_n_rows")
        .withColumnRenamed("error_1", "first_error")
        .drop("n_rows_2", "preview_1", "preview_2", "error_2")
    )


def with_memory(turns: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``memory``: the last N remembered earlier turns of the session, oldest first.

    N is the session's memory size. Remembered turns are numbered per session;
    each turn then joins exactly the numbers it needs, so no turn gathers more
    than N entries and no unbounded list is built.
    """
    size = sessions.select("session_id", F.greatest(T.memory_limit(F.col("memory_input")), F.lit(0)).alias("_n"))
    by_session = Window.partitionBy("session_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    t = turns.join(size, "session_id", "left").withColumn("_n", F.coalesce("_n", F.lit(3)))
    t = t.withColumn("_before", F.coalesce(F.sum(F.col("remembered").cast("int")).over(by_session), F.lit(0)))
    answers = t.where("remembered").select(
        "session_id",
        (F.col("_before") + 1).alias("_idx"),
        F.struct(F.col("text").alias("question"), F.col("final_sql").alias("sql"), F.col("preview").alias("result")).alias("_entry"),
    )
    # Without an earlier answer there is nothing to list; a sequence from 1 to 0 would count down.
    wanted = t.where((F.col("_n") > 0) & (F.col("_before") > 0)).select(
        "session_id", "turn",
        F.explode(F.sequence(F.greatest(F.col("_before") - F.col("_n") + 1, F.lit(1)), F.col("_before"))).alias("_idx"),
    )
    mem = wanted.join(answers, ["session_id", "_idx"]).groupBy("session_id", "turn").agg(
        F.array_sort(F.collect_list(F.struct("_idx", "_entry"))).alias("_m")
    ).select("session_id", "turn", F.transform("_m", lambda x: x["_entry"]).alias("memory"))
    empty = F.array().cast("array<struct<question:string,sql:string,result:string>>")
    return t.join(mem, ["session_id", "turn"], "left").withColumn(
        "memory", F.coalesce(F.col("memory"), empty)
    ).drop("_n", "_before")


def render_memory(memory: Column) -> Column:
    """Numbered blocks of question, SQL and result preview; empty memory gives ''."""
    blocks = F.transform(
        memory,
        lambda m, i: F.format_string(
            "[%d] Question: %s\nSQL: %s\nFirst rows:\n%s\n",
            i + 1, m["question"], m["sql"], F.coalesce(m["result"], F.lit("")),
        ),
    )
    return F.when(F.size(memory) == 0, F.lit("")).otherwise(
        F.concat(F.lit("Earlier answers in this session, oldest first:\n"), F.array_join(blocks, "\n"))
    )


def prompts(turns: DataFrame) -> DataFrame:
    """Add ``messages``: the system message (rules, table, schema, memory) and the user question."""
    rules = F.replace(F.lit(GENERATION_PROMPT.replace("{cap}", str(DEFAULT_ROW_CAP))), F.lit("{table}"), F.col("table_name"))
    system = F.concat_ws("\n\n", rules, F.concat(F.lit("Columns:\n"), F.col("schema_text")), render_memory(F.col("memory")))
    return turns.withColumn(
        "messages",
        F.array(
            F.struct(F.lit("system").alias("role"), system.alias("content")),
            F.struct(F.lit("user").alias("role"), F.col("text").alias("content")),
        ),
    )


def repair_prompt(turns: DataFrame) -> DataFrame:
    """Add ``repair_messages`` for failed turns: the SQL, its error, the table and schema."""
    content = F.lit(REPAIR_PROMPT)
    for key, col in (("{sql}", "sql"), ("{error}", "error_text"), ("{table}", "table_name"), ("{schema}", "schema_text")):
        content = F.replace(content, F.lit(key), F.coalesce(F.col(col), F.lit("")))
    return turns.withColumn(
        "repair_messages", F.array(F.struct(F.lit("system").alias("role"), content.alias("content")))
    )


# -------------------------------------------------------------- the queries


def _replayed(spark: SparkSession, warehouse: str) -> DataFrame:
    turns = answer_turns(spark, warehouse)
    return with_memory(turns, read_table(spark, warehouse, "agent_sessions"))


def session_replay(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every logged turn replayed: routing, final SQL, outcome, attempts and memory size."""
    t = _replayed(spark, warehouse)
    return t.select(
        "session_id", "turn", "kind", "country", "table_name", F.col("status").alias("route_status"),
        "final_sql", "final_outcome", "attempts", "n_rows", "error", "remembered",
        F.size("memory").alias("memory_entries"),
    )


def question_answering(spark: SparkSession, warehouse: str) -> DataFrame:
    """Answers to the logged questions that reached a country table."""
    t = _replayed(spark, warehouse).where((F.col("kind") == "question") & (F.col("status") == "ok"))
    return t.select(
        "session_id", "turn", "table_name", "text", "sql", "outcome", "repair_sql", "repair_outcome",
        "final_sql", "final_outcome", "attempts", "n_rows", "preview", "error", "remembered",
    )


def run_select(spark: SparkSession, warehouse: str) -> DataFrame:
    """Outcome of running each turn's generated SQL: rows, empty or error."""
    t = answer_turns(spark, warehouse).where(F.col("outcome").isNotNull())
    return t.select(
        "session_id", "turn", "table_name", "sql", "outcome",
        F.col("first_n_rows").alias("n_rows"), F.col("first_error").alias("error"),
    )


def repair_once(spark: SparkSession, warehouse: str) -> DataFrame:
    """Failed turns with their one repair: repaired SQL, its outcome and the final state."""
    t = answer_turns(spark, warehouse).where(F.col("outcome") == "error")
    t = repair_prompt(t.withColumn("error_text", F.col("first_error")))
    return t.select(
        "session_id", "turn", "table_name", "sql", F.col("first_error").alias("error"), "repair_messages",
        "repair_response", "repair_sql", "repair_outcome", "final_sql", "final_outcome", "attempts",
    )


def rolling_memory(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each turn's remembered earlier answers (question, SQL, preview), oldest first."""
    t = _replayed(spark, warehouse)
    return t.select("session_id", "turn", "memory", F.size("memory").alias("n_entries"))


def memory_context(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each turn's memory rendered as the numbered text blocks given to the model."""
    t = _replayed(spark, warehouse)
    return t.select("session_id", "turn", render_memory(F.col("memory")).alias("memory_context"))


def result_preview(spark: SparkSession, warehouse: str) -> DataFrame:
    """The five-row preview kept with each successful, non-empty answer."""
    t = answer_turns(spark, warehouse).where(F.col("remembered"))
    return t.select("session_id", "turn", "final_sql", "n_rows", "preview")


def default_row_cap(spark: SparkSession, warehouse: str) -> DataFrame:
    """Whether each answer was capped at 50 rows (no limit asked for) and its row count."""
    t = answer_turns(spark, warehouse).where(F.col("outcome").isNotNull())
    return t.select(
        "session_id", "turn", "sql", (~F.col("capped")).alias("limit_requested"),
        F.when(F.col("capped"), F.lit(DEFAULT_ROW_CAP)).alias("row_cap"), "outcome", F.col("first_n_rows").alias("n_rows"),
    )


def sql_safety_check(spark: SparkSession, warehouse: str) -> DataFrame:
    """Verdict on every generated statement before it runs: ok, or why not."""
    catalog = column_catalog(spark, warehouse)
    q = route(classify_inputs(questions_log(spark, warehouse)), schema_texts(catalog)).select(
        "session_id", "turn", "table_name", "status"
    )
    r = replies_log(spark, warehouse).withColumn("sql", T.extract_sql(F.col("reply")))
    j = r.join(q, ["session_id", "turn"], "inner").where(F.col("status") == "ok")
    j = stored(j.withColumn("capped", F.lit(False)), "statements")
    judged = run_statements(spark, j, country_tables(warehouse, catalog), execute=False)
    verdict = F.coalesce("verdict", F.lit("no_sql"))
    return j.join(judged.select("table_name", "sql", "verdict"), ["table_name", "sql"], "left").select(
        "session_id", "turn", "attempt", "table_name", "sql", verdict.alias("verdict"), (verdict == "ok").alias("accepted")
    )


def generation_prompts(spark: SparkSession, warehouse: str) -> DataFrame:
    """The model messages built for every routed question."""
    t = prompts(_replayed(spark, warehouse).where((F.col("kind") == "question") & (F.col("status") == "ok")))
    return t.select("session_id", "turn", "table_name", "messages")
