"""Dimension values available for grouping and filtering."""

from pyspark.sql import DataFrame

from flightbook.functions.sql_text import array_of
from flightbook.plans.evaluate import evaluate
from flightbook.plans.layer import MetricLayer
from flightbook.plans.model import Measure, MetricModel
from flightbook.plans.resolve import Plan, resolve


def count_dimension_values(layer: MetricLayer) -> DataFrame:
    """Count fact rows for each observed value of each source's dimensions."""
    model = layer.model
    measures = {
        f"rows_in_{s}": Measure(f"rows_in_{s}", s, "count") for s in model.sources
    }
    count_model = MetricModel(model.sources, model.dimensions, measures)
    pairs = [
        (source, d.name) for d in model.dimensions.values() for source in d.sources
    ]
    plans = {
        plan_id: resolve(count_model, Plan([f"rows_in_{source}"], [dimension]))
        for plan_id, (source, dimension) in enumerate(pairs)
    }
    counts = evaluate(layer.book, count_model, plans)
    sources, dimensions = map(array_of, zip(*pairs, strict=True))
    return counts.selectExpr(
        f"{sources}[plan_id] AS source",
        f"{dimensions}[plan_id] AS dimension",
        f"coalesce({', '.join(model.dimensions)}) AS label",
        f"{' + '.join(name for name in measures if name in counts.columns)} AS row_count",
    )
