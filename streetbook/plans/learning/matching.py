"""Train a model on reviewed addresses to match input addresses to streets."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.numbers import postal_code
from streetbook.functions.stretches import street_range_contains
from streetbook.operators.relational import join_lookup_table
from streetbook.plans.addresses.by_code import CODES_PER_SECTOR
from streetbook.plans.addresses.lines import split_lines
from streetbook.plans.addresses.requests import (
    normalize_requests,
    extract_request_codes,
)
from streetbook.plans.learning.candidates import (
    generate_candidates,
    first_word,
    build_street_entries,
    street_name_variants,
)
from streetbook.plans.learning.evaluation import is_held_out, report_accuracy
from streetbook.sources.scratch import (
    keeps_only_result,
    materialize,
    resolve_output_folder,
)
from streetbook.sources.tables import read_release, read_table

_THRESHOLDS = [step / 20 for step in range(1, 20)]


@keeps_only_result
def matched_addresses(
    requests: DataFrame,
    reviews: DataFrame,
    streets: DataFrame,
    neighbourhoods: DataFrame,
    localities: DataFrame,
    output: str,
    seed: int = 0,
) -> DataFrame:
    """Return the most likely street for each request, or null, with a confidence score.

    A logistic regression is trained on 80% of the reviews, using features that compare a request
    with a candidate street. It is saved to ``output/model`` with the threshold below which no match
    is predicted. Accuracy on the 20% holdout set is written to ``output/accuracy``, alongside a
    baseline that uses only the input postal code.
    """
    entries = materialize(build_street_entries(streets, neighbourhoods, localities))
    addresses = materialize(_prepare_addresses(requests, entries))
    pairs = materialize(
        _compute_pair_features(
            generate_candidates(addresses, entries), addresses, entries
        )
    )

    labels = reviews.select(
        "request_id",
        F.col("log_nu").alias("verdict"),
        is_held_out("request_id", seed).alias("held_out"),
    )
    train_labels = labels.filter(~F.col("held_out"))
    model = _train(pairs.join(train_labels, "request_id"))
    best_candidates = materialize(_select_best_candidates(model, pairs))
    threshold = _tune_threshold(best_candidates.join(train_labels, "request_id"))
    model.stages[-1].setThreshold(threshold)
    model.write().overwrite().save(f"{output}/model")

    score = F.coalesce("score", F.lit(0.0))
    predictions = addresses.join(best_candidates, "request_id", "left").join(
        labels, "request_id", "left"
    )
    predictions = predictions.select(
        "request_id",
        F.col("held_out").isNotNull().alias("reviewed"),
        F.coalesce("held_out", F.lit(False)).alias("held_out"),
        F.when(score >= threshold, F.col("log_nu")).alias("matched_log_nu"),
        F.when(score >= threshold, score).otherwise(1 - score).alias("confidence"),
        "verdict",
    )
    holdout = predictions.filter("held_out").join(
        _predict_baseline(requests, streets), "request_id"
    )
    report_accuracy(
        holdout, "verdict", "matched_log_nu", F.col("by_code"), f"{output}/accuracy"
    )
    return predictions.drop("verdict")


def learn_address_matching(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Train on reviewed addresses and match requests to streets, tolerating errors in any field."""
    return matched_addresses(
        read_table(spark, data_dir, "address_requests"),
        read_table(spark, data_dir, "address_reviews"),
        *read_release(spark, data_dir),
        resolve_output_folder(spark, output, "learn_address_matching"),
        seed,
    )


def _prepare_addresses(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Normalise requests and fill missing fields from the parsed free-text address line."""
    normalized = normalize_requests(requests)
    parsed_lines = split_lines(requests, entries)
    fields = [name for name in normalized.columns if name != "request_id"]
    joined = normalized.join(
        parsed_lines.select("request_id", F.struct(*fields).alias("line")),
        "request_id",
        "left",
    )
    merged = joined.select(
        "request_id", *(F.coalesce(c, f"line.{c}").alias(c) for c in fields)
    )
    return merged.withColumn("names", street_name_variants(F.col("street")))


def _build_feature_columns() -> dict[str, Column]:
    """Build features comparing the input address (``typed``) with a candidate (``listed``)."""
    address = F.col("typed")
    candidate = F.col("listed")
    name_pairs = [
        (address.names[i], candidate.names[j]) for i in range(2) for j in range(2)
    ]
    name_distance = F.least(*(_edits(a, b, up_to=6) for a, b in name_pairs))
    name_similarity = 1 - F.least(
        F.try_divide(name_distance, F.length(address.names[0])), F.lit(1)
    )
    code_distance = _edits(
        address.cep.cast("string"), candidate.cep.cast("string"), up_to=2
    )
    address_sector, candidate_sector = (
        F.floor(side.cep / CODES_PER_SECTOR) for side in (address, candidate)
    )
    locality_distance = _edits(address.locality, candidate.locality, up_to=1)
    number_in_range = street_range_contains(candidate.stretch, address.house_number)
    return {
        "same_code": code_distance == 0,
        "similar_code": code_distance <= 2,
        "same_sector": address_sector == candidate_sector,
        "other_code": code_distance > 0,
        "same_label": address.street == candidate.street,
        "same_type": F.array_contains(candidate.kinds, first_word(address.street)),
        "same_name": name_distance == 0,
        "similar_name": name_distance <= 2,
        "other_name": name_distance > 2,
        "name_likeness": F.when(name_distance <= 6, name_similarity),
        "similar_locality": locality_distance <= 1,
        "other_locality": locality_distance > 1,
        "same_state": address.uf == candidate.uf,
        "same_neighbourhood": address.neighbourhood == candidate.neighbourhood,
        "other_neighbourhood": address.neighbourhood != candidate.neighbourhood,
        "same_stretch": number_in_range,
        "other_stretch": ~number_in_range,
        "uniqueness": 1 / F.col("n_alike"),
    }


def _edits(a: Column, b: Column, up_to: int) -> Column:
    """Return the Levenshtein distance, capped at ``up_to + 1``."""
    return F.when(a == b, 0).otherwise(
        F.pmod(F.levenshtein(a, b, up_to), F.lit(up_to + 2))
    )


def _compute_pair_features(
    candidates: DataFrame, addresses: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return ``request_id``, ``log_nu`` and the ``signals`` feature struct, with nulls as zero."""
    address_structs = addresses.select("request_id", F.struct("*").alias("typed"))
    # Repartition by the join key so that deduplication and the join share one shuffle.
    entries = entries.repartition("entry_id").distinct()
    entry_structs = entries.select("entry_id", F.struct("*").alias("listed"))
    pairs = candidates.join(address_structs, "request_id").join(
        entry_structs, "entry_id"
    )
    features = (
        F.zeroifnull(value.cast("double")).alias(name)
        for name, value in _build_feature_columns().items()
    )
    return pairs.select(
        "request_id", "listed.log_nu", F.struct(*features).alias("signals")
    )


def _train(labelled_pairs: DataFrame) -> PipelineModel:
    feature_names = labelled_pairs.schema["signals"].dataType.names
    label = F.col("log_nu").eqNullSafe(F.col("verdict")).cast("double").alias("label")
    # Add one synthetic example per class as a prior, so the model is usable even without reviews.
    prior = labelled_pairs.sparkSession.range(2, numPartitions=1).select(
        *(
            (F.col("id") != int(name.startswith("other"))).cast("double")
            for name in feature_names
        ),
        "id",
    )
    examples = labelled_pairs.select("signals.*", label).union(prior)
    weighted = materialize(examples.groupBy(*examples.columns).count())
    assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
    classifier = LogisticRegression(weightCol="count", regParam=1e-3, maxIter=20)
    return PipelineModel([assembler, classifier.fit(assembler.transform(weighted))])


def _select_best_candidates(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    scored = model.transform(pairs.select("request_id", "log_nu", "signals.*"))
    score = vector_to_array(F.col("probability"))[1].alias("score")
    best = scored.groupBy("request_id").agg(
        F.max(F.struct(score, "log_nu")).alias("best")
    )
    return best.select("request_id", "best.*")


def _tune_threshold(labelled: DataFrame) -> float:
    """Return the match threshold that maximises accuracy on the labelled requests."""
    predictions = (
        F.when(F.col("score") >= threshold, F.col("log_nu"))
        for threshold in _THRESHOLDS
    )
    n_correct = labelled.agg(
        *(F.count_if(p.eqNullSafe(F.col("verdict"))) for p in predictions)
    ).first()
    return max(
        zip(n_correct, _THRESHOLDS), key=lambda pair: (pair[0], -abs(pair[1] - 0.5))
    )[1]


def _predict_baseline(requests: DataFrame, streets: DataFrame) -> DataFrame:
    """Predict the smallest street id with the request's postal code, as a baseline."""
    code = postal_code("cep").alias("cep")
    street_by_code = (
        streets.groupBy(code).agg(F.min("log_nu").alias("by_code")).dropna(subset="cep")
    )
    return join_lookup_table(extract_request_codes(requests), street_by_code, "cep")
