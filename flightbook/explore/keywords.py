"""A keyword reading of questions, for when no language model is plugged in."""

import re
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.errors import AnalysisException

from flightbook.explore.composer import build_query
from flightbook.explore.names import get_dimension_labels, resolve_names
from flightbook.explore.wording import (
    Phrase,
    Request,
    UnclearQuestionError,
    match_phrases,
    parse_request,
    vocabulary,
    tokenize_question,
)
from flightbook.functions.periods import whole_months
from flightbook.plans.layer import MetricLayer
from flightbook.plans.model import MetricModel
from flightbook.plans.resolve import Plan


class KeywordInterpreter:
    """Recognises the metric model's names, `words` and `known_labels`, periods and rankings.

    It does not guess. A question with a word that it cannot place raises `Unclear`, because
    skipping the word could answer a different question.
    """

    def __init__(self, model: MetricModel, today: date):
        self.model = model
        self.today = today
        self._meanings = vocabulary(model)
        self._all_labels = lambda name: model.dimensions[name].known_labels

    @classmethod
    def for_questions(
        cls, layer: MetricLayer, questions: Iterable[str]
    ) -> "KeywordInterpreter":
        """An interpreter that also knows the marts' labels and the names in some questions."""
        interpreter = cls(layer.model, layer.book.as_of)
        interpreter._all_labels = lambda name: get_dimension_labels(layer, name)
        phrases = {
            phrase for text in questions for phrase in interpreter._possible_names(text)
        }
        for phrase, labels in resolve_names(layer, phrases).items():
            interpreter._meanings[phrase] = Phrase("labels", labels)
        return interpreter

    def plan(self, question: str) -> Plan | None:
        request = self._read(question)
        beyond_model = set(request.breakdowns) - set(self.model.dimensions)
        if (
            beyond_model
            or request.counted
            or request.thresholds
            or any(request.periods)
        ):
            return None
        filters = self._filters(request)
        # Pacing is a state, so beside other figures it may stand without the month asked for.
        splits = [
            name for name in filters if name != "month" or len(request.measures) == 1
        ]
        measures = [self._part_with(name, splits) for name in request.measures]
        order_by = None
        descending = self._descending(request)
        if request.end or request.limit:
            order_by = self._part_with(
                request.ranked[0], [*splits, *request.breakdowns]
            )
            measures[request.measures.index(request.ranked[0])] = order_by
            if (
                descending
                and self.model.measures[order_by].always_ascending
                and request.end
            ):
                raise UnclearQuestionError(
                    f"Rankings by {order_by} can only start at the worst."
                )
        totals = request.totals and not order_by
        return Plan(
            measures,
            request.breakdowns,
            filters,
            (),
            totals,
            order_by,
            descending,
            request.limit,
        )

    def statement(self, question: str) -> str | None:
        """Sums or counts with mart columns that the metric model lacks."""
        request = self._read(question)
        descending = self._descending(request)
        return build_query(
            self.model, request, self._filters(request), descending, self.today
        )

    def repair(
        self, question: str, statement: str, error: AnalysisException
    ) -> str | None:
        """Move a column that was put on the wrong table to the only table that has it."""
        if error.getCondition() != "UNRESOLVED_COLUMN.WITH_SUGGESTION":
            return None
        details = {
            key: text.replace("`", "")
            for key, text in error.getMessageParameters().items()
        }
        wrong = details["objectName"]
        column = wrong.rpartition(".")[2]
        right = [
            c for c in details["proposal"].split(", ") if c.rpartition(".")[2] == column
        ]
        return (
            re.sub(rf"\b{re.escape(wrong)}\b", right[0], statement)
            if len(right) == 1
            else None
        )

    def _read(self, question: str) -> Request:
        return parse_request(
            self.model, match_phrases(question, self._meanings), self.today
        )

    def _possible_names(self, question: str) -> list[str]:
        """The quoted names, and every run of the question's words that has an unknown word."""
        words = tokenize_question(question)
        unknown = {
            word
            for kind, word in match_phrases(question, self._meanings)
            if kind == "unknown"
        }
        runs = (
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        )
        quoted = [word.lower() for word in words if word.startswith('"')]
        return quoted + [
            " ".join(run).lower() for run in runs if unknown.intersection(run)
        ]

    def _filters(self, request: Request) -> dict[str, list[str]]:
        """The labels to keep by dimension. Excluding some means listing all the others."""
        filters = dict(request.kept)
        for name, excluded in request.excluded.items():
            among = filters.get(name) or self._all_labels(name)
            filters[name] = [label for label in among if label not in excluded]
            if not filters[name]:
                raise UnclearQuestionError(
                    f"There is no short list of every other {name} to keep."
                )
        days = request.periods.get(None, [])
        if months := whole_months(days):
            filters["month"] = months
        elif days:
            filters["day"] = [day.isoformat() for day in days]
        return filters

    def _part_with(self, name: str, dimensions: Sequence[str]) -> str:
        """A measure if it has some dimensions, or else the one part of a sum that does.

        Adjustments have no line item or day, so what a line item billed is its net revenue.
        """
        measure = self.model.measures[name]
        carriers = [
            self.model.dimensions[dimension].sources for dimension in dimensions
        ]
        parts = [
            base
            for base in measure.bases
            if all(self.model.measures[base].source in sources for sources in carriers)
        ]
        if parts == measure.bases:
            return name
        if parts == measure.bases[:1] and measure.bases == list(measure.add):
            return parts[0]
        raise UnclearQuestionError(f"There is no {name} by {' and '.join(dimensions)}.")

    def _descending(self, request: Request) -> bool:
        name, inverse = request.ranked or (None, False)
        if request.end in ("worst", "best"):
            high_is_bad = name is not None and self.model.measures[name].worst == "high"
            return high_is_bad == (request.end == "worst")
        return (request.end != "low") != (
            inverse and bool(request.end or request.limit)
        )
