"""Run user-supplied SQL, restricted to read-only access to the marts.

Spark's parser determines the statement type and the analysed plan identifies its data sources, so
comments and quoting cannot bypass validation. This guards against mistakes and explains why a
statement is rejected; it does not replace storage-level access control.
"""

import re
from collections.abc import Collection, Iterator
from contextlib import ExitStack
from itertools import pairwise
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from flightbook.operators.profile import profile_columns
from flightbook.session import session_setting
from flightbook.sources.tables import create_literal_table
from flightbook.warehouse import descriptions
from flightbook.warehouse.book import Book
from flightbook.warehouse.models import MARTS

MAX_RESULT_ROWS = 5000

_STRING_OR_COMMENT = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/"""
_FLAGS = re.IGNORECASE | re.DOTALL
_SEMICOLON = re.compile(rf"{_STRING_OR_COMMENT}|`[^`]*`|(;)", _FLAGS)
_MART_SCHEMA = re.compile(
    rf"({_STRING_OR_COMMENT})|`?\bmart`?\s*\.\s*(?=`?(?:dim|fct)_)", _FLAGS
)
# Functions that call into Java or build identifiers at runtime.
_BLOCKED_FUNCTIONS = re.compile(r"(?:try_)?reflect|java_method|identifier", _FLAGS)
_LEADING_COMMENTS = re.compile(r"\A(?:\s+|--[^\n]*|/\*(?:(?!/\*).)*?\*/)+", _FLAGS)
_INSPECTION_COMMAND = re.compile(r"(describe|summarize|explain)\s+(.+)", _FLAGS)
_TABLE_NAME = re.compile(r"[\w.`]+")
# Logical plan leaf nodes that read no stored data.
_ALLOWED_LEAF_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "Range",
}
_ALLOWED_LEAF_NODES |= {"CTERelationRef", "UnionLoopRef"}


class StatementNotAllowedError(ValueError):
    """The statement is not a single read-only query on the marts. Rephrasing it will not help."""


def _extract_single_statement(sql: str) -> str:
    semicolons = [match.start() for match in _SEMICOLON.finditer(sql) if match[1]]
    statement, trailing = (
        (sql[: semicolons[0]], sql[semicolons[0] :]) if semicolons else (sql, "")
    )
    if re.sub(r"--[^\n]*|/\*.*?\*/|[;\s]", "", trailing, flags=_FLAGS):
        raise StatementNotAllowedError("Only one statement can be run at a time.")
    if not statement.strip():
        raise StatementNotAllowedError("The statement is empty.")
    return statement.strip()


def _extract_function_names(spark: SparkSession, sql: str) -> list[str]:
    """Return the token before each `(` outside strings and comments, using Spark's lexer."""
    char_stream = getattr(spark._jvm, "org.antlr.v4.runtime.CharStreams").fromString(
        sql.upper()
    )
    lexer = getattr(spark._jvm, "org.apache.spark.sql.catalyst.parser.SqlBaseLexer")(
        char_stream
    )
    tokens = [
        token.getText() for token in lexer.getAllTokens() if not token.getChannel()
    ]
    return [
        name.strip('`"').lower()
        for name, next_token in pairwise(tokens)
        if next_token == "("
    ]


def _require_query(spark: SparkSession, sql: str) -> None:
    # Spark applies variable substitution before parsing, even inside string literals.
    if "${" in sql:
        raise StatementNotAllowedError("${ could reach outside the marts.")
    for name in (
        _extract_function_names(spark, sql) if _BLOCKED_FUNCTIONS.search(sql) else ()
    ):
        if _BLOCKED_FUNCTIONS.fullmatch(name):
            raise StatementNotAllowedError(f"{name} could reach outside the marts.")
    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        parser.parseQuery(sql)
    except ParseException:
        command = parser.parsePlan(sql).nodeName()
        reason = f"Only queries can be run, and this is a command ({command})."
        raise StatementNotAllowedError(reason) from None


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    return (sequence.apply(index) for index in range(sequence.size()))


def _validate_plan_sources(plan: JavaObject, allowed_views: Collection[str]) -> None:
    node_name = plan.nodeName()
    if node_name == "View" and plan.desc().identifier().table() in allowed_views:
        return
    if node_name == "ScriptTransformation":
        raise StatementNotAllowedError("TRANSFORM would run a program on the cluster.")
    children = list(_iter_scala_seq(plan.children()))
    if node_name == "View" or not (children or node_name in _ALLOWED_LEAF_NODES):
        raise StatementNotAllowedError(
            "Only the marts can be read, not other schemas, tables or views."
        )
    for subplan in (*children, *_iter_scala_seq(plan.subqueries())):
        _validate_plan_sources(subplan, allowed_views)


def _run_query(book: Book, sql: str) -> DataFrame:
    spark = book.spark
    sql = _MART_SCHEMA.sub(lambda match: match[1] or "", sql)
    _require_query(spark, sql)
    views = {mart: f"{mart}_{uuid4().hex}" for mart in MARTS if mart in sql.lower()}
    if views:
        ctes = ", ".join(f"{mart} AS (TABLE {view})" for mart, view in views.items())
        sql = f"WITH {ctes} (\n{sql}\n)"
    with ExitStack() as stack:
        stack.enter_context(session_setting(spark, "spark.sql.runSQLOnFiles", "false"))
        for mart, view in views.items():
            book.as_stored()[mart].createTempView(view)
            stack.callback(spark.catalog.dropTempView, view)
        try:
            result_df = spark.sql(sql)
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
                raise
            relation_name = error.getMessageParameters()["relationName"]
            raise StatementNotAllowedError(
                f"{relation_name} is no mart, and files and other schemas cannot be read."
                f" The marts are {', '.join(MARTS)}."
            ) from None
    _validate_plan_sources(
        result_df._jdf.queryExecution().analyzed(), set(views.values())
    )
    return result_df


def _run_inspection(book: Book, command: str, target: str) -> DataFrame:
    df = _run_query(
        book, f"TABLE {target}" if _TABLE_NAME.fullmatch(target) else target
    )
    if command == "summarize":
        return profile_columns(df)
    if command == "explain":
        plan = df._jdf.queryExecution().simpleString()
        return create_literal_table(book.spark, [[plan]], "plan string")
    column_metadata = [
        (
            column.name,
            column.dataType.simpleString(),
            descriptions.COLUMN_DESCRIPTIONS.get(column.name),
        )
        for column in df.schema
    ]
    return create_literal_table(
        book.spark,
        column_metadata,
        "column_name string, data_type string, description string",
    )


def run_statement(
    book: Book, sql: str, max_rows: int | None = MAX_RESULT_ROWS
) -> DataFrame:
    """Run one read-only statement on the marts, limiting query results to `max_rows`.

    The `mart.` prefix is optional. Supports queries, SHOW TABLES, and DESCRIBE, SUMMARIZE or
    EXPLAIN on a mart or a query. Anything else raises `StatementNotAllowedError`. An error in an
    allowed statement raises Spark's `AnalysisException`. The pacing fact table is exposed with all
    of its as-of dates.
    """
    statement = _extract_single_statement(_LEADING_COMMENTS.sub("", sql))
    if re.fullmatch(r"show\s+tables(\s+(in|from)\s+mart)?", statement, _FLAGS):
        marts = [(mart, descriptions.TABLE_DESCRIPTIONS[mart]) for mart in MARTS]
        return create_literal_table(
            book.spark, marts, "table_name string, description string"
        )
    if inspection := _INSPECTION_COMMAND.fullmatch(statement):
        return _run_inspection(book, inspection[1].lower(), inspection[2])
    result_df = _run_query(book, statement)
    return result_df if max_rows is None else result_df.limit(max_rows)
