"""Predict a street's type (rua, avenida, ...) to complete street labels that lack one.

The model is a naive Bayes classifier, stored as two count-based tables and applied with joins, so
there is no limit on the number of types or features.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetbook.functions.text import fold
from streetbook.operators.partitioning import repartition_for_sort
from streetbook.operators.relational import join_lookup_table, union_parts
from streetbook.plans.learning.evaluation import is_held_out, report_accuracy
from streetbook.sources.scratch import (
    keeps_only_result,
    materialize,
    resolve_output_folder,
    write_table,
)
from streetbook.sources.tables import read_table

# Pseudocount per feature, distributed by the type priors, so rare features carry little weight.
SMOOTHING_STREETS = 20

# Maximum number of types pivoted into one row (block) of feature weights.
_TYPES_PER_BLOCK = 12
# Broadcast up to this many weight rows for the most frequent features. The rest are shuffled.
BROADCAST_ROWS = 50_000


@dataclass(frozen=True)
class TypeModel:
    """Naive Bayes model with type priors (``types``) and per-type feature weights (``evidence``)."""

    types: DataFrame
    evidence: DataFrame

    @classmethod
    def train(cls, labelled: DataFrame, features: DataFrame, path: str) -> TypeModel:
        """Fit the model on the ``features`` of streets with a ``known_type`` and save it."""
        labelled = labelled.select("log_nu", F.col("known_type").alias("type"))
        prior = (F.count("*") / max(labelled.count(), 1)).alias("share")
        types = write_table(labelled.groupBy("type").agg(prior), f"{path}/types")
        occurrences = features.join(labelled, "log_nu").withColumn(
            "clue", F.explode("clues")
        )
        counts = occurrences.groupBy("clue", "type").count()
        weight = F.log1p(F.col("count") / (SMOOTHING_STREETS * F.col("share"))).alias(
            "evidence"
        )
        weights = join_lookup_table(counts, types, "type").select(
            "clue", "type", weight
        )
        return cls(types, write_table(weights, f"{path}/evidence"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TypeModel:
        return cls(
            spark.read.parquet(f"{path}/types"), spark.read.parquet(f"{path}/evidence")
        )

    def commonest(self) -> tuple[str | None, float]:
        """Return the most frequent type and its prior."""
        return self.types.orderBy(F.desc("share"), "type").first() or (None, 0.0)

    def predict(
        self,
        streets: DataFrame,
        features: DataFrame,
        broadcast_rows: int = BROADCAST_ROWS,
    ) -> DataFrame:
        """Add the most likely ``predicted_type`` and its ``confidence`` to each ``log_nu``.

        A type never observed with any of a street's features is scored by its prior alone. Only the
        most frequent such type can win, and their total mass is one minus the other types' priors.
        """
        blocks = self._scored_blocks(features, broadcast_rows)
        scored = blocks.groupBy("log_nu").agg(
            F.max("best").alias("best"),
            F.collect_list("score").alias("scores"),
            F.sum("share").alias("seen_share"),
        )
        majority_type, majority_prior = self.commonest()
        fallback = F.struct(
            F.log(F.lit(majority_prior)).alias("score"),
            F.lit(majority_type).cast("string").alias("type"),
        )
        max_score = F.col("best.score")
        unseen_mass = F.greatest(1 - F.zeroifnull("seen_share"), F.lit(0)) * F.exp(
            -max_score
        )
        scores = F.coalesce("scores", F.array())
        sum_exp = F.aggregate(
            scores, unseen_mass, lambda acc, score: acc + F.exp(score - max_score)
        )
        return (
            streets.join(scored, "log_nu", "left")
            .withColumn("best", F.greatest("best", fallback))
            .select(
                *streets.columns,
                F.col("best.type").alias("predicted_type"),
                F.least(F.zeroifnull(1 / sum_exp), F.lit(1.0)).alias("confidence"),
            )
        )

    def _scored_blocks(self, features: DataFrame, broadcast_rows: int) -> DataFrame:
        """Return the ``best`` observed type and total ``score`` and ``share`` per street and block."""
        n_types = max(self.types.count(), 1)
        slots = [f"slot_{n}" for n in range(min(n_types, _TYPES_PER_BLOCK))]

        def pivot_by_slot(value: Column, prefix: str = "") -> list[Column]:
            slot_values = (
                F.max(F.when(F.col("slot") == n, value)) for n in range(len(slots))
            )
            return [
                column.alias(prefix + slot) for column, slot in zip(slot_values, slots)
            ]

        type_index = F.row_number().over(Window.orderBy(F.desc("share"), "type")) - 1
        position_cols = {
            "block": F.floor(type_index / len(slots)),
            "slot": type_index % len(slots),
        }
        types = materialize(self.types.withColumns(position_cols))
        types_by_block = types.groupBy("block").agg(
            *pivot_by_slot(F.struct("type", "share"), "in_")
        )
        weights = materialize(
            join_lookup_table(self.evidence, types, "type")
            .groupBy("clue", "block")
            .agg(
                F.sum(F.expm1("evidence") * F.col("share")).alias("frequency"),
                *pivot_by_slot(F.col("evidence")),
            )
        )
        street_weights = _join_feature_weights(
            features, weights, broadcast_rows // math.ceil(n_types / len(slots))
        )
        sums = street_weights.groupBy("log_nu", "block").agg(
            *(F.sum(slot).alias(slot) for slot in slots)
        )
        scores = join_lookup_table(
            sums, F.broadcast(types_by_block), "block", "inner"
        ).withColumns({slot: F.col(slot) + F.log(f"in_{slot}.share") for slot in slots})
        scored_types = [
            F.struct(F.col(slot).alias("score"), f"in_{slot}.type") for slot in slots
        ]
        max_score = F.col("best.score")
        sum_exp = sum(F.zeroifnull(F.exp(F.col(slot) - max_score)) for slot in slots)
        priors = (F.nvl2(slot, f"in_{slot}.share", F.lit(0.0)) for slot in slots)
        return scores.withColumn("best", F.array_max(F.array(*scored_types))).select(
            "log_nu",
            "best",
            (max_score + F.log(sum_exp)).alias("score"),
            sum(priors).alias("share"),
        )


def _join_feature_weights(
    features: DataFrame, weights: DataFrame, n_common: int
) -> DataFrame:
    """Join each ``log_nu`` to the ``weights`` of its features, partitioned by street.

    Most streets share a few features, such as an empty note, which would skew a join by feature.
    The ``n_common`` most frequent are therefore broadcast-joined after repartitioning by street.
    """
    frequencies = weights.groupBy("clue").agg(F.sum("frequency").alias("frequency"))
    common_features = (
        frequencies.orderBy(F.desc("frequency"), "clue").limit(n_common).select("clue")
    )
    common_features = F.broadcast(materialize(common_features))
    value_cols = weights.drop("clue", "frequency").columns
    common_weights = weights.join(common_features, "clue").select(
        "clue", F.struct(*value_cols).alias("common")
    )

    exploded = features.select("log_nu", F.explode("clues").alias("clue"))
    rare_weights = join_lookup_table(
        exploded.join(common_features, "clue", "left_anti"), weights, "clue", "inner"
    )
    combined = union_parts([rare_weights.select("log_nu", *value_cols), features])
    combined = repartition_for_sort(combined, ["log_nu"], exploded.count())
    combined = combined.withColumn("clue", F.explode_outer("clues"))
    joined = combined.join(F.broadcast(common_weights), "clue", "left").select(
        "log_nu",
        *(F.coalesce(name, f"common.{name}").alias(name) for name in value_cols),
    )
    return joined.dropna(subset="block")


def extract_street_features(streets: DataFrame) -> DataFrame:
    """Collect the distinct features (``clues``) of each ``log_nu``, excluding the type column."""

    def normalize_text(column: str) -> Column:
        """Normalise the text and replace every number with the same placeholder."""
        return F.regexp_replace(fold(column), "[0-9]+", "9")

    name_cols = {"short": "log_no_abrev", "name": "log_no"}
    tokenized = streets.filter(F.col("log_nu").isNotNull()).withColumns(
        {
            name: F.coalesce(F.split(normalize_text(column), " "), F.array())
            for name, column in name_cols.items()
        }
    )
    # A short name usually starts with the abbreviated type, unless the flag marks it as unused.
    no_type_marker = F.when(F.col("log_sta_tlo") == "N", "bare")
    prefix_feature = F.concat_ws(
        "=", F.lit("opening"), F.get("short", 0), no_type_marker
    )
    # Features are assumed independent, so a fixed phrase or a word in both names counts only once.
    note_feature = F.concat_ws("=", F.lit("note"), normalize_text("log_complemento"))
    words = F.concat("name", F.filter("short", lambda _, i: i > 0))
    word_features = F.transform(words, lambda word: F.concat(F.lit("word="), word))
    features = F.concat(F.array(prefix_feature, note_feature), word_features)
    by_street = (
        tokenized.select("log_nu", features.alias("clues"))
        .repartition("log_nu")
        .groupBy("log_nu")
    )
    return by_street.agg(
        F.array_distinct(F.flatten(F.collect_set("clues"))).alias("clues")
    )


@keeps_only_result
def predicted_types(streets: DataFrame, output: str, seed: int = 0) -> DataFrame:
    """Train on 80% of the streets with a known type and predict the type of every street.

    The model is saved to ``output/model``. Holdout accuracy is written to ``output/accuracy``,
    alongside a majority-class baseline. Predictions are null if no street has a known type.
    """
    has_type = F.col("known_type").isNotNull()
    labels = materialize(
        streets.filter(F.col("log_nu").isNotNull())
        .groupBy("log_nu")
        .agg(F.min(fold("tlo_tx")).alias("known_type"))
        .withColumn("held_out", has_type & is_held_out("log_nu", seed))
    )
    features = materialize(extract_street_features(streets))
    model = TypeModel.train(
        labels.filter(has_type & ~F.col("held_out")), features, f"{output}/model"
    )

    predictions = materialize(model.predict(labels, features))
    holdout = predictions.filter("held_out")
    majority_type = F.lit(model.commonest()[0])
    report_accuracy(
        holdout, "known_type", "predicted_type", majority_type, f"{output}/accuracy"
    )
    return predictions


def predict_street_type(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Train a classifier on names, short names and complements, and predict every street's type."""
    folder = resolve_output_folder(spark, output, "predict_street_type")
    return predicted_types(read_table(spark, data_dir, "streets"), folder, seed)
