"""Answer natural-language questions over the marts.

A question is first translated into a metric layer plan, which handles subtotals and measures from
multiple fact tables correctly by construction. If that fails, it is translated into a SQL
statement, which is validated as read-only and gets one repair attempt. Translation is delegated
to an `Interpreter`.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from flightbook.explore.keywords import KeywordInterpreter
from flightbook.explore.statements import StatementNotAllowedError, run_statement
from flightbook.explore.wording import UnclearQuestionError
from flightbook.operators.stacking import union_by_name
from flightbook.plans.layer import MetricLayer
from flightbook.plans.resolve import Plan, PlanRejectedError, ResolvedPlan, resolve
from flightbook.sources.tables import create_literal_table


class Interpreter(Protocol):
    """Translates questions into plans or SQL, for example with a language model.

    Methods signal failure by returning None, or by raising `UnclearQuestionError` with a reason.
    """

    def plan(self, question: str) -> Plan | None:
        """Translate the question into a metric layer plan."""

    def statement(self, question: str) -> str | None:
        """Translate the question into a single Spark SQL query over the marts."""

    def repair(
        self, question: str, statement: str, error: AnalysisException
    ) -> str | None:
        """Return a corrected statement based on Spark's analysis error."""


@dataclass(frozen=True)
class Interpretation:
    """How a question is routed: `measures` (a metric plan), `statement` (SQL) or `declined`."""

    question: str
    route: str
    notes: Sequence[str]
    plan: ResolvedPlan | None = None
    statement: str | None = None
    statement_rows: DataFrame | None = None

    @property
    def read_as(self) -> str | None:
        """The plan as JSON, or the SQL statement, so users can spot a misinterpretation."""
        if self.plan is None:
            return self.statement
        fields = asdict(self.plan).items()
        display_fields = {
            name: value for name, value in fields if name not in ("sources", "notes")
        }
        return json.dumps(display_fields, ensure_ascii=False)


class QuestionAnswerer:
    """Answers questions over a metric layer's tables, using `KeywordInterpreter` by default."""

    def __init__(self, layer: MetricLayer, interpreter: Interpreter | None = None):
        self.layer = layer
        self._interpreter = interpreter

    def ask(self, question: str) -> tuple[Interpretation, DataFrame | None]:
        """Return a question's interpretation and its result, which is None if it was declined."""
        interpretation = self.read(question)
        if interpretation.plan:
            return interpretation, self.layer.answer(interpretation.plan).table()
        return interpretation, interpretation.statement_rows

    def read(self, question: str, saved_plan: Plan | None = None) -> Interpretation:
        """Choose a question's route without computing its answer.

        Falls back to `saved_plan` if the question text does not produce a valid plan.
        """
        interpreter = self._interpreter or KeywordInterpreter.for_questions(
            self.layer, [question]
        )
        notes, parsed_plan = [], None
        try:
            parsed_plan = interpreter.plan(question)
        except UnclearQuestionError as error:
            notes.append(str(error))
        for plan in filter(None, (parsed_plan, saved_plan)):
            if plan is saved_plan:
                notes.append("The wording gives no plan, so the saved one is tried.")
            try:
                resolved = resolve(self.layer.model, plan)
                return Interpretation(
                    question, "measures", [*notes, *resolved.notes], plan=resolved
                )
            except PlanRejectedError as error:
                notes.append(str(error))
        try:
            statement = interpreter.statement(question)
            if statement is None:
                raise UnclearQuestionError(
                    "The question fits no measure or mart column."
                )
            statement, result_df = self._run_with_one_repair(
                interpreter, question, statement
            )
        except (
            UnclearQuestionError,
            StatementNotAllowedError,
            AnalysisException,
        ) as error:
            notes.append(str(error).strip().splitlines()[0])
            return Interpretation(question, "declined", list(dict.fromkeys(notes)))
        return Interpretation(
            question, "statement", notes, statement=statement, statement_rows=result_df
        )

    def answer_all(self, interpretations: Mapping[int, Interpretation]) -> DataFrame:
        """Answer a batch of questions keyed by id, sharing fact table scans across their plans.

        Each question gets one metadata row with its `route`, `notes` and `read_as`. A plan adds one
        row per group and measure, and a statement adds one per result row. `labels` holds the group
        or result row as JSON.
        """
        plans = {
            qid: interp.plan for qid, interp in interpretations.items() if interp.plan
        }
        measures_df = self.layer.answer_all(plans).selectExpr(
            "plan_id",
            "total_level",
            f"to_json(struct({', '.join(self.layer.model.dimensions)})) AS labels",
            "measure",
            "value",
        )
        statement_dfs = [
            df.selectExpr(f"{qid} AS plan_id", "to_json(struct(*)) AS labels")
            for qid, interp in interpretations.items()
            if (df := interp.statement_rows) is not None
        ]
        routes_df = create_literal_table(
            self.layer.book.spark,
            [
                (
                    qid,
                    interp.question,
                    interp.route,
                    " ".join(interp.notes),
                    interp.read_as,
                )
                for qid, interp in interpretations.items()
            ],
            "plan_id bigint, question string, route string, notes string, read_as string",
        )
        answers_df = union_by_name([measures_df, *statement_dfs]).join(
            routes_df.drop("notes", "read_as"), "plan_id"
        )
        return union_by_name([routes_df, answers_df])

    def _run_with_one_repair(
        self, interpreter: Interpreter, question: str, statement: str
    ) -> tuple[str, DataFrame]:
        try:
            return statement, run_statement(self.layer.book, statement, max_rows=None)
        except AnalysisException as error:
            repaired = interpreter.repair(question, statement, error)
            if repaired is None:
                raise
            return repaired, run_statement(self.layer.book, repaired, max_rows=None)
