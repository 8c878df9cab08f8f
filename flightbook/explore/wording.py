"""Parse question text into measures, breakdowns, periods, filters and a ranking."""

import calendar
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from decimal import Decimal
from typing import Any, NamedTuple

from flightbook.functions.periods import month_end
from flightbook.plans.model import MetricModel


class Phrase(NamedTuple):
    kind: str
    meaning: Any = None


class UnclearQuestionError(ValueError):
    """The question contains unknown words or is ambiguous."""


# Built-in vocabulary, in addition to the words declared by the metric model.
_NUMBER_WORDS = {
    "two": 2,
    "three": 3,
    "four": 4,
    "five": 5,
    "six": 6,
    "seven": 7,
    "eight": 8,
    "nine": 9,
}
_NUMBER_WORDS |= {
    "ten": 10,
    "fifteen": 15,
    "twenty": 20,
    "thirty": 30,
    "forty": 40,
    "fifty": 50,
}
_KEYWORDS = {
    Phrase("end", "high"): "most, top, largest, biggest, highest, furthest",
    Phrase("end", "low"): "least, lowest, smallest, fewest, bottom",
    Phrase("end", "worst"): "worst",
    Phrase("end", "best"): "best",
    Phrase("comparison", ">"): "above, over, more than, greater than",
    Phrase("comparison", ">="): "at least",
    Phrase("comparison", "<"): "below, under, less than, fewer than",
    Phrase("comparison", "<="): "at most",
    Phrase("negation"): "outside, except, excluding",
    Phrase("totals"): "total, subtotal",
    Phrase("count"): "how many, number of",
    Phrase("accounts"): "not rolled up",
    Phrase("link", "from"): "from",
    Phrase("link", "between"): "between",
    Phrase("link", "to"): "to, through",
    Phrase("link", "by"): "by, per, each, which",
    # Mart columns that are available to SQL statements but are not metric model dimensions.
    Phrase("column", "billing_month"): "billing month",
    Phrase("column", "revenue_basis"): "revenue basis",
    Phrase("column", "discount_rate"): "discount rate",
    Phrase("column", "timezone"): "timezone, time zone",
    Phrase("column", "flight_start"): "flight start, flights starting",
    Phrase("column", "flight_end"): "flight end, flights ending",
    Phrase("column", "flight_days"): "flight days",
}
_STOP_WORDS = (
    "a all an and are as at book did do does every for give given had has have how in is line me"
    " money much of on one our show sum table that the there us was we were what whole with"
)
_PERIOD_COLUMNS = ("billing_month", "flight_start", "flight_end")
_NUMBER_COLUMNS = ("discount_rate", "flight_days")

_DATE = r"[0-9]{4}-[0-9]{2}(?:-[0-9]{2})?\b"
_NUMBER = r"(?:(?<!\w)-)?[0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?\b"


def tokenize_question(question: str) -> list[str]:
    """Split a question into quoted names, dates, numbers, words and significant symbols."""
    return re.findall(rf'"[^"]*"|{_DATE}|{_NUMBER}|[^\W_]+|[%<>=]', question)


def _humanize_name(name: str) -> str:
    return name.replace("_", " ").lower()


def vocabulary(model: MetricModel) -> dict[str, Phrase]:
    """Map each known term to its phrase. Measures also flag whether the term means a low value."""
    vocab = dict.fromkeys(_STOP_WORDS.split(), Phrase("filler"))
    for name, measure in model.measures.items():
        direct = Phrase("measure", (name, False))
        inverse = Phrase("measure", (name, True))
        vocab |= dict.fromkeys((_humanize_name(name), *measure.words), direct)
        vocab |= dict.fromkeys(measure.inverse_words, inverse)
    vocab |= {
        _humanize_name(name): Phrase("dimension", name) for name in model.dimensions
    }
    for name, dimension in model.dimensions.items():
        vocab |= dict.fromkeys(dimension.words, Phrase("dimension", name))
        for label in dimension.known_labels:
            vocab[label] = Phrase("labels", {name: [label]})
            vocab.setdefault(_humanize_name(label), vocab[label])
    vocab |= {
        month.name.lower(): Phrase("months", (month, month)) for month in calendar.Month
    }
    vocab |= {f"q{n}": Phrase("months", (3 * n - 2, 3 * n)) for n in range(1, 5)}
    vocab |= {
        word: Phrase("number", Decimal(number))
        for word, number in _NUMBER_WORDS.items()
    }
    return vocab | {
        w: phrase for phrase, words in _KEYWORDS.items() for w in words.split(", ")
    }


def _parse_literal(token: str) -> Phrase:
    if token.startswith('"'):
        return Phrase("name", token.strip('"'))
    if re.fullmatch(_DATE, token):
        try:
            start = date.fromisoformat(f"{token}-01"[:10])
        except ValueError:
            return Phrase("unknown", token)
        return Phrase(
            "period", (start, start if token == str(start) else month_end(token))
        )
    if re.fullmatch(r"(?:19|20)[0-9]{2}", token):
        return Phrase("year", int(token))
    if re.fullmatch(_NUMBER, token):
        return Phrase("number", Decimal(token.replace(",", "")))
    return Phrase("unknown", token)


def match_phrases(question: str, vocab: Mapping[str, Phrase]) -> list[Phrase]:
    """Split a question into phrases by greedy longest match, dropping stop words."""
    tokens, phrases = tokenize_question(question), []
    while tokens:
        matches = (
            (length, vocab[variant])
            for length in range(len(tokens), 0, -1)
            for text in [" ".join(tokens[:length])]
            for variant in (text, text.lower(), text.lower().removesuffix("s"))
            if variant in vocab
        )
        length, phrase = next(matches, None) or (1, _parse_literal(tokens[0]))
        phrases.append(phrase)
        del tokens[:length]
    return [phrase for phrase in phrases if phrase.kind != "filler"]


def _resolve_periods(phrases: Sequence[Phrase], today: date) -> list[Phrase]:
    """Convert months and quarters, with their optional years, into date ranges.

    A month without a year resolves to its latest occurrence that starts by the end of the next
    period in the question, or by `today` if there is none.
    """
    resolved, cutoff = [], today
    for phrase in reversed(phrases):
        if phrase.kind == "months":
            start_month, end_month = phrase.meaning
            has_year = resolved and resolved[-1].kind == "year"
            year = (
                resolved.pop().meaning
                if has_year
                else cutoff.year - (start_month > cutoff.month)
            )
            phrase = Phrase(
                "period",
                (date(year, start_month, 1), month_end(f"{year}-{end_month:02d}")),
            )
        if phrase.kind == "period":
            cutoff = phrase.meaning[1]
        resolved.append(phrase)
    return resolved[::-1]


@dataclass
class Request:
    """A parsed question.

    Attributes:
        counted: The dimension whose members are counted, used instead of measures.
        breakdowns: Model dimensions and other mart columns to group by, in question order.
        kept, excluded: Labels to include or exclude, by dimension.
        periods: Dates to filter on, by column. The None key refers to the fact tables' own dates.
        thresholds: (column, comparison, number) predicates that a line item must satisfy.
        end: Which values rank first: `high`, `low`, `worst` or `best`.
        ranked: The measure to rank by, and whether the term used for it means a low value.
    """

    measures: list[str] = field(default_factory=list)
    counted: str | None = None
    breakdowns: list[str] = field(default_factory=list)
    kept: dict[str, list[str]] = field(default_factory=dict)
    excluded: dict[str, list[str]] = field(default_factory=dict)
    periods: dict[str | None, list[date]] = field(default_factory=dict)
    thresholds: list[tuple[str, str, Decimal]] = field(default_factory=list)
    totals: bool = False
    end: str | None = None
    ranked: tuple[str, bool] | None = None
    limit: int | None = None


class _RequestParser:
    """Consumes a question's phrases from left to right to build a `Request`."""

    def __init__(self, model: MetricModel, phrases: list[Phrase]):
        self.model = model
        self.phrases = phrases
        self.request = Request()

    def _take(self, *kinds: str) -> list | None:
        """Consume the next phrases and return their meanings if they match `kinds`, else None."""
        if tuple(phrase.kind for phrase in self.phrases[: len(kinds)]) != kinds:
            return None
        return [self.phrases.pop(0).meaning for _ in kinds]

    def _period(self, column: str | None = None) -> bool:
        is_range_start = self.phrases[:1] in (
            [Phrase("link", "from")],
            [Phrase("link", "between")],
        )
        if match := is_range_start and self._take("link", "period", "link", "period"):
            _, (start, _), link, (_, end) = match
        elif match := self._take("link", "period", "period"):
            link, (start, _), (_, end) = match
        elif (
            self.phrases[1:2] == [Phrase("link", "to")]
            and self.phrases[0].kind == "period"
        ):
            (start, _), link, (_, end) = (
                self._take("period", "link", "period") or self._give_up()
            )
        elif self._take("link", "period") or self._take("link", "year"):
            raise UnclearQuestionError("A range of dates needs both its ends.")
        elif match := self._take("period"):
            link, (start, end) = "to", match[0]
        elif match := self._take("year"):
            link, start, end = "to", date(match[0], 1, 1), date(match[0], 12, 31)
        else:
            return False
        if link not in ("to", "between") or end < start:
            raise UnclearQuestionError("The range of dates is not clear.")
        days = (start + timedelta(n) for n in range((end - start).days + 1))
        self.request.periods.setdefault(column, []).extend(days)
        return True

    def _threshold(self) -> bool:
        """Parse a numeric predicate on a line item column.

        Predicates on aggregates are rejected because they would depend on the grouping.
        """
        measures = self.model.measures.values()
        line_item_columns = {
            (m.name, False): m.column for m in measures if m.source == "line_items"
        }
        if match := self._take("column", "comparison", "number"):
            column, comparison, number = match
        elif match := self._take("measure", "comparison", "number"):
            column = line_item_columns.get(match[0])
            comparison = match[1]
            number = match[2]
        elif match := self._take("comparison", "number", "measure"):
            comparison = match[0]
            number = match[1]
            column = line_item_columns.get(match[2])
        else:
            return False
        if column not in (*_NUMBER_COLUMNS, *line_item_columns.values()):
            raise UnclearQuestionError(
                "Only a line item's own terms and figures can be compared with a number."
            )
        self.request.thresholds.append((column, comparison, number))
        return True

    def _labels(
        self, filters: dict[str, list[str]], dimension: str | None = None
    ) -> bool:
        """Parse a name or label and add it to `filters`.

        Uses `dimension` if given (e.g. after "the brand"), otherwise the coarsest matching one.
        """
        kind, meaning = self.phrases[0] if self.phrases else Phrase("nothing")
        if kind == "labels" and dimension in (None, *meaning):
            dimension = dimension or next(iter(meaning))
            labels = meaning[dimension]
        elif (
            kind == "name" and dimension and self.model.dimensions[dimension].is_entity
        ):
            labels = [meaning]
        else:
            return False
        del self.phrases[0]
        filters.setdefault(dimension, []).extend(labels)
        return True

    def _exclusions(self) -> None:
        (dimension,) = self._take("dimension") or [None]
        if not self._labels(self.request.excluded, dimension):
            raise UnclearQuestionError("Only names and labels can be excluded.")
        while self._labels(self.request.excluded, list(self.request.excluded)[-1]):
            pass

    def _dimension(self, name: str) -> None:
        """Group by a dimension unless it only introduces a filter, as in "for line items with"."""
        is_ranked = self.request.limit or self.request.end
        is_filter_only = name == "line_item" and self._threshold() and not is_ranked
        if not is_filter_only and not self._labels(self.request.kept, name):
            self.request.breakdowns.append(name)

    def _column(self) -> None:
        """Group by a column unless a threshold or period follows, e.g. "flights ending in July"."""
        if not self._threshold():
            (column,) = self._take("column")
            if not (column in _PERIOD_COLUMNS and self._period(column)):
                self.request.breakdowns.append(column)

    def _ranking(self) -> bool:
        request = self.request
        if match := self._take("end"):
            if request.end not in (None, "high", match[0]):
                raise UnclearQuestionError("The ranking has two directions.")
            request.end = match[0]
            next_measures = (
                phrase.meaning for phrase in self.phrases if phrase.kind == "measure"
            )
            request.ranked = next(next_measures, request.ranked)
        elif match := self._take("number"):
            if request.limit or match[0] < 1 or match[0] % 1:
                raise UnclearQuestionError(f"It is not clear what {match[0]} counts.")
            request.limit = int(match[0])
        return bool(match)

    def _give_up(self):
        raise UnclearQuestionError("The question fits no measure or mart column.")

    def read_next(self) -> None:
        request = self.request
        if self._period() or self._ranking() or self._labels(request.kept):
            return
        if match := self._take("count", "dimension"):
            request.counted = match[1]
            if request.counted == "line_item":
                self._threshold()
        elif self.phrases[0] == Phrase("link", "by") and (
            match := self._take("link", "dimension")
        ):
            request.breakdowns.append(match[1])
            self._dimension(match[1])
        elif match := self._take("dimension"):
            self._dimension(match[0])
        elif self.phrases[0].kind == "column":
            self._column()
        elif self.phrases[0] == Phrase("link", "by") and (
            match := self._take("link", "column")
        ):
            request.breakdowns.append(match[1])
        elif match := self._take("measure") or self._take("count", "measure"):
            request.measures.append(match[-1][0])
            request.ranked = request.ranked or match[-1]
            if len(match) > 1 and self.model.measures[match[-1][0]].places is not None:
                raise UnclearQuestionError(
                    f"Amounts of {match[-1][0]} can be added up, but not counted."
                )
        elif self._take("negation"):
            self._exclusions()
        elif self._take("totals"):
            request.totals = True
        elif self._take("accounts"):
            request.breakdowns = [
                "advertiser" if b == "brand" else b for b in request.breakdowns
            ]
        elif not self._take("link"):
            self._give_up()


def parse_request(
    model: MetricModel, phrases: Sequence[Phrase], today: date
) -> Request:
    """Parse all of a question's phrases into a `Request`, or raise `UnclearQuestionError`."""
    if unknown := [phrase.meaning for phrase in phrases if phrase.kind == "unknown"]:
        raise UnclearQuestionError(
            f"The question fits no measure or mart column: {', '.join(unknown)}."
        )
    parser = _RequestParser(model, _resolve_periods(phrases, today))
    while parser.phrases:
        parser.read_next()
    request = parser.request
    request.measures = list(dict.fromkeys(request.measures))
    request.breakdowns = list(dict.fromkeys(request.breakdowns))
    if bool(request.measures) == bool(request.counted):
        raise UnclearQuestionError("The question fits no measure or mart column.")
    # With multiple breakdowns the ranking is ambiguous, e.g. "by campaign for our largest client".
    if (request.end or request.limit) and len(request.breakdowns) != 1:
        raise UnclearQuestionError("A ranking needs exactly one thing to rank.")
    return request
