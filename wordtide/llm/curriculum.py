"""Mix sources by weights that change over the course of training.

A source's schedule is its weight at evenly spaced moments from the start of training to its end,
with straight lines between them. The area under it sets the source's share of all words, and the
area up to a moment the words due by then. A document is placed at the moment when its source's
demand reaches it, and the documents of all sources are then range-sorted by that moment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.expressions import WORD_PATTERN, null_to_empty
from wordtide.llm.frames import unpack_row, stored, checkpoint_for_join, pack_row
from wordtide.llm.ordering import with_exclusive_prefix_sums


def _source_join_key(source_col: str) -> Column:
    """The source as a join key under which null matches null."""
    return F.struct(F.col(source_col).alias("source")).alias("origin")


def _document_key(id_col: str, source_col: str, text_col: str) -> Column:
    parts = F.col(id_col).alias("id"), F.col(source_col).alias("source")
    return F.struct(*parts, F.xxhash64(text_col).alias("text_hash")).alias("document")


def assign_schedules_round_robin(
    docs: DataFrame, patterns: Sequence[Sequence[float]], source_col: str = "source"
) -> DataFrame:
    """``(source, schedule)``: the ``patterns`` in turn, over sources by code point, null last."""
    sources = stored(docs.select(F.col(source_col).alias("source")).distinct())
    ranked = with_exclusive_prefix_sums(
        sources, [], [F.asc_nulls_last("source")], rank=F.lit(1)
    )
    schedules = F.array(
        *[F.lit([float(weight) for weight in pattern]) for pattern in patterns]
    )
    schedule = schedules[(F.col("rank") % len(patterns)).cast("int")]
    return ranked.select(F.col("source").alias(source_col), schedule.alias("schedule"))


def _integrate_schedules(schedules: DataFrame, source_col: str) -> DataFrame:
    """``(origin, knots, areas)``: each schedule, and the area under it up to each of its knots."""
    given = F.col("schedule")
    valid = (F.size(given) > 0) & F.forall(
        given, lambda w: (w >= 0) & (w < float("inf"))
    )
    knots = (
        F.when(valid & (F.size(given) == 1), F.concat(given, given))
        .when(valid, given)
        .otherwise(F.raise_error("A schedule must hold finite weights of 0 or more"))
    )

    def extend(areas: Column, i: Column) -> Column:
        trapezoid = (
            (F.col("knots")[i - 1] + F.col("knots")[i]) / 2 / (F.size("knots") - 1)
        )
        return F.array_append(areas, areas[i - 1] + trapezoid)

    none_yet = F.array(F.lit(0.0)).cast("array<double>")
    areas = F.aggregate(F.sequence(F.lit(1), F.size("knots") - 1), none_yet, extend)
    return (
        schedules.groupBy(_source_join_key(source_col))
        .agg(F.max(F.col("schedule").cast("array<double>")).alias("schedule"))
        .dropna(subset="schedule")
        .select("origin", knots.alias("knots"))
        .withColumn("areas", areas)
    )


def _with_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add ``target``: shares by weight, with what exceeds a source's limit left to the rest."""
    weight = F.coalesce(F.element_at("areas", -1), F.lit(0.0))
    limit = F.col("source_size") * float(max_epochs)
    level, n_full = 0.0, -1
    while True:
        full = limit <= weight * level
        words, given, open_weight, now_full = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(full, limit).otherwise(0.0)),
            F.sum(F.when(~full, weight).cast("decimal(38, 18)")),
            F.count_if(full),
        ).first()
        if now_full <= n_full or not open_weight:
            return sources.withColumn("target", F.least(limit, weight * level))
        level = (volume * words - given) / float(open_weight)
        n_full = now_full


def _schedule_inverse_cdf(share: Column) -> Column:
    """The moment, from 0 to 1, at which ``share`` of the area under a schedule has passed."""
    knots = F.col("knots")
    areas = F.col("areas")
    segments = F.size("knots") - 1
    area = share * F.element_at(areas, -1)
    segment = F.size(
        F.filter(F.slice(areas, 2, segments - 1), lambda up_to: up_to < area)
    )
    start, end = knots[segment], knots[segment + 1]
    rest = (area - areas[segment]) * segments
    # The root of start * x + (end - start) * x^2 / 2 = rest, in a form that allows a level segment.
    root = F.sqrt(F.greatest(start * start + 2 * (end - start) * rest, F.lit(0.0)))
    return (segment + F.least(2 * rest / (start + root), F.lit(1.0))) / segments


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """A row for each time that the mix takes a document, and one for each document never taken.

    The sources share ``volume`` times all words by the mean weight of their ``schedules``, which is
    ``(source, schedule)``, but none gives more than ``max_epochs`` times its own. A source's
    documents queue in an order drawn from ``seed``, over and over, and are taken whole as long as
    their middle lies within the target. The words taken therefore miss it by half a document at
    most.

    Columns: ``document`` (``id``, ``source``, ``text_hash``), ``rank`` in the queue, ``size`` in
    words, ``source_size``, ``target``, and, null if it is not taken, ``epoch`` from 0, ``moment``
    from 0 to 1 and ``position``, the words that come before it in training. No text is shuffled.

    Texts of any length are counted whole; null and blank ones have size 0 and are never taken. Null
    is a source like any other, a source without a schedule gets nothing, and one with several
    follows the greatest. Repeated rows and null ids are documents of their own. Ties are broken by
    source and id, so reruns agree. Other columns are ignored, and no rows give no rows.
    """
    if volume < 0 or max_epochs < 1:
        raise ValueError("volume must not be negative, and max_epochs must be positive")
    size = (
        F.regexp_count(null_to_empty(text_col), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    key = _document_key(id_col, source_col, text_col)
    sized = stored(docs.select(key, _source_join_key(source_col), size))
    sources = sized.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = stored(
        sources.join(_integrate_schedules(schedules, source_col), "origin", "left")
    )
    sources = checkpoint_for_join(_with_targets(sources, volume, max_epochs))

    order = [F.xxhash64(F.lit(seed), "document"), "document"]
    queued = with_exclusive_prefix_sums(
        sized, ["origin"], order, rank=F.lit(1), before=F.col("size")
    )

    def demand(epoch: Column) -> Column:
        return epoch * F.col("source_size") + F.col("before") + F.col("size") / 2

    epochs = F.filter(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda epoch: (F.col("size") > 0) & (demand(epoch) <= F.col("target")),
    )
    taken = F.col("epoch").isNotNull()
    timed = (
        queued.join(sources, "origin")
        .withColumn("epoch", F.explode_outer(epochs))
        .withColumn(
            "moment",
            F.when(
                taken, _schedule_inverse_cdf(demand(F.col("epoch")) / F.col("target"))
            ),
        )
        .select("document", "rank", "size", "source_size", "target", "epoch", "moment")
    )
    order = ["moment", "document.source", "document.id", "rank", "epoch"]
    placed = with_exclusive_prefix_sums(
        stored(timed), [], order, position=F.when(taken, F.col("size"))
    )
    return placed.withColumn("position", F.when(taken, F.col("position")))


def apply_training_order(
    docs: DataFrame,
    plan: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The rows as often as ``plan`` takes them, with their ``epoch``, sorted by ``position``.

    Writing the result gives files whose names and rows are in training order. Of rows that are
    equal in id, source and text, one stands for all. Other columns pass through unless a result has
    their name.
    """
    rows = docs.select(pack_row(), _document_key(id_col, source_col, text_col))
    places = stored(
        plan.where("position IS NOT NULL").select("document", "epoch", "position")
    )
    placed = (
        rows.dropDuplicates(["document"]).join(places, "document").orderBy("position")
    )
    return unpack_row(placed, {"epoch": F.col("epoch"), "position": F.col("position")})
