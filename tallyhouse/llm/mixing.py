"""Mix sources to target weights under a curriculum, using only DataFrame functions.

Each source has a piecewise linear schedule: its weight at evenly spaced knots from the start of
training to the end. The integral of the schedule sets the source's share of the word budget.
The cumulative integral gives the words required from the source so far. Inverting it at each
document's midpoint gives the document's position in training, from 0 to 1.

Running word counts are computed per source over range partitions, so no source has to fit in one
task. Only the sources table, with one row per source, goes through an unpartitioned window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc_nulls_last,
    col,
    concat,
    element_at,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.rows import (
    NON_WHITESPACE_PATTERN,
    document_key,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ordered import with_running_sums
from tallyhouse.scratch import materialize, scratch_tables


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` round-robin to the sources of `docs`, in code point order, nulls last."""
    choices = lit([[float(weight) for weight in schedule] for schedule in schedules])
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    sources = docs.select("source").distinct()
    return sources.select(
        "source", choices[source_index % len(schedules)].alias("schedule")
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return one row per row of `docs`, with its `positions` in training, if any.

    `schedules` has one row per `source`, with a `schedule` of non-negative weights. The total word
    count times `budget` is allocated to sources by weight. Each `target` is capped at `max_epochs`
    times `source_size`, and the excess is redistributed. Whole documents are sampled in an order
    set by `seed`, so the words `taken` from a source are within half a document of its target.

    Null is treated as a regular source. Sources without a schedule are not sampled, nor are null
    or wordless texts, which have `size` 0. Duplicate rows count as separate documents.
    """
    return _build_plan(docs, schedules, budget, max_epochs, seed).select(
        "key.doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        "positions",
    )


def training_order(plan: DataFrame) -> DataFrame:
    """Explode `plan_mix` output to one row per sample, with `epoch`, `position` and rank `step`."""
    samples = plan.select(
        "doc_id", "source", "size", posexplode("positions").alias("epoch", "position")
    )
    order_by = ["position", "source", "doc_id"]
    ranked = with_running_sums(
        samples.withColumn("uses", lit(1)), [], order_by, ["uses"]
    )
    return ranked.select(*samples.columns, (col("running_uses") - 1).alias("step"))


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the rows sampled by `plan_mix`, once per `epoch` and range-sorted by `position`.

    Rows with the same id, source and text all get their other columns from one of those rows.
    Existing `epoch` and `position` columns are overwritten, so the output can be mixed again.
    """
    plan = _build_plan(docs, schedules, budget, max_epochs, seed)
    samples = plan.select("key", posexplode("positions").alias("epoch", "position"))
    rows = (
        pack_rows(docs, _document_source_key())
        .dropDuplicates(["key"])
        .join(samples, "key")
        .orderBy("position", "key")
    )
    return unpack_rows(rows, epoch=col("epoch"), position=col("position"))


def _document_source_key() -> Column:
    return document_key().withField("source", col("source")).alias("key")


def _build_plan(
    docs: DataFrame, schedules: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1"
        )
    word_count = regexp_count(text_or_empty(), lit(NON_WHITESPACE_PATTERN)).cast("long")
    with scratch_tables(docs.sparkSession) as store:
        doc_sizes = store(
            docs.select(_document_source_key(), "source", word_count.alias("size"))
        )
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        sources = store(
            _compute_source_targets(source_sizes, schedules, budget, max_epochs)
        )
        random_order = [xxhash64(lit(seed), "key"), "key"]
        running_sizes = with_running_sums(doc_sizes, ["source"], random_order, ["size"])

        midpoint = col("running_size") - col("size") / 2
        epochs = sequence(lit(0), lit(max_epochs - 1))
        word_offsets = transform(
            epochs, lambda epoch: epoch * col("source_size") + midpoint
        )
        within_target = F.filter(
            word_offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
        )
        positions = transform(
            within_target, lambda offset: _schedule_inverse_cdf(offset / col("target"))
        )
        return materialize(
            null_safe_join(running_sizes, sources, "source", "inner").select(
                "key", "size", "source_size", "target", positions.alias("positions")
            )
        )


def _compute_source_targets(
    source_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source's `schedule`, cumulative `integrals`, `weight` and `target` word count."""
    source_schedules = schedules.groupBy("source").agg(
        F.max("schedule").cast("array<double>").alias("given")
    )
    knots = when(size("given") > 0, col("given")).otherwise(lit([0.0]))
    knots = transform(knots, lambda weight: greatest(weight, lit(0.0)))
    sources = (
        null_safe_join(source_sizes, source_schedules, "source", "left")
        .withColumn(
            "schedule", when(size(knots) > 1, knots).otherwise(concat(knots, knots))
        )
        .withColumn("integrals", _cumulative_integrals(col("schedule")))
        .withColumn("weight", element_at("integrals", -1))
        .withColumn(
            "cap", when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0)
        )
    )
    # Water-filling: sources saturate in order of cap / weight. For each source, assume all earlier
    # ones are capped and compute the rest's words per unit weight. The maximum is the true level.
    fill_window = Window.orderBy(try_divide("cap", "weight"), "source")
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    preceding = fill_window.rowsBetween(first, -1)
    all_rows = fill_window.rowsBetween(first, last)
    remaining_words = budget * F.sum("source_size").over(all_rows) - zeroifnull(
        F.sum("cap").over(preceding)
    )
    remaining_weight = F.sum("weight").over(all_rows) - zeroifnull(
        F.sum("weight").over(preceding)
    )
    target = least("cap", col("weight") * F.max("level").over(all_rows))
    return sources.withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    ).select(
        "source",
        "source_size",
        "schedule",
        "integrals",
        "weight",
        target.alias("target"),
    )


def _cumulative_integrals(schedule: Column) -> Column:
    """Integrate a schedule up to each of its knots using the trapezoidal rule."""
    n_segments = size(schedule) - 1

    def accumulate_area(areas: Column, knot: Column) -> Column:
        trapezoid = (schedule[knot - 1] + schedule[knot]) / (2 * n_segments)
        return array_append(areas, element_at(areas, -1) + trapezoid)

    return aggregate(sequence(lit(1), n_segments), lit([0.0]), accumulate_area)


def _schedule_inverse_cdf(fraction: Column) -> Column:
    """Return the training position at which a source reaches `fraction` (0 to 1) of its target."""
    schedule = col("schedule")
    integrals = col("integrals")
    area = fraction * col("weight")
    n_segments = size(schedule) - 1
    knot = size(F.filter(integrals, lambda integral: integral < area)) - 1
    height = schedule[knot]
    slope = schedule[knot + 1] - schedule[knot]
    residual = (area - integrals[knot]) * n_segments
    # Solve height * x + slope * x^2 / 2 = residual, in a form that is also valid for zero slope.
    end_height = sqrt(greatest(height * height + 2 * slope * residual, lit(0.0)))
    return (knot + 2 * residual / (height + end_height)) / n_segments
