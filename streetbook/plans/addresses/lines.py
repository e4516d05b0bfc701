"""Parsing of single-line, free-text addresses.

Users delimit address fields inconsistently, or not at all, so known names from the postal table
are matched first and used as anchors. The tokens between anchors are assigned to fields by
separators and position, so that misspelt and unknown names are extracted too.

Two field orders are supported: street, number, neighbourhood, locality, state; and locality, state,
street, number, neighbourhood. The postal code may appear anywhere, and any field may be missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.text import fold
from streetbook.functions.typed_input import house_number, typed_postal_code
from streetbook.operators.relational import join_lookup_table
from streetbook.plans.addresses.requests import build_normalized_postal_rows
from streetbook.sources.scratch import keeps_only_result, materialize
from streetbook.sources.tables import read_release, read_table

_NAME_KINDS = ("street", "neighbourhood", "locality", "uf")
_CEP_PATTERN = r"(?i)(?:\bcep\W*+)?(?<![0-9])([0-9]{1,2}\.?[0-9]{3}-?[0-9]{3})(?![0-9])"
# "nº 12" marks a house number and "s/n" marks a missing one.
_NUMBER_MARKER_PATTERN = r"(?i)\b(?:s/n[º°o]?|n[º°]|n\.(?= ?[0-9]))(?!\p{L})"
_SEPARATOR_PATTERN = r"[,;\n]|\s-\s"


@keeps_only_result
def split_lines(requests: DataFrame, names: DataFrame) -> DataFrame:
    """Parse each ``typed_line`` into the columns of a normalized request.

    ``names`` is the normalized ``street``, ``neighbourhood``, ``locality`` and ``uf`` vocabulary.
    ``remark`` holds the words after the address. ``street_listed`` and ``locality_listed`` indicate
    whether those fields matched a known name or were only inferred from their position.
    """
    lines = materialize(_words(requests))
    lines = lines.join(_match_known_names(lines, names), "request_id", "left")
    lines = _find_street(
        _find_locality(lines.withColumn("hits", F.coalesce("hits", F.array())))
    )
    number = F.try_element_at("words", F.col("number_at")).try_cast("double")
    return lines.select(
        "request_id",
        "cep",
        _text("street_start", "street_end").alias("street"),
        house_number(number).alias("house_number"),
        _text("neighbourhood_start", "neighbourhood_end").alias("neighbourhood"),
        _text("locality_start", "locality_end").alias("locality"),
        _text("locality_end", "uf_end").alias("uf"),
        _text(F.greatest("neighbourhood_end", "uf_end"), "line_end").alias("remark"),
        _is_known_name("street").alias("street_listed"),
        _is_known_name("locality").alias("locality_listed"),
    )


def parse_address_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split one-line addresses into street, number, neighbourhood, locality, state and code."""
    names = build_normalized_postal_rows(*read_release(spark, data_dir))
    return split_lines(read_table(spark, data_dir, "address_requests"), names)


def _words(requests: DataFrame) -> DataFrame:
    """Extract each line's postal code and tokenize the remainder into normalized ``words``.

    ``breaks`` holds the positions of the words that follow a separator.
    """
    lines = requests.select("request_id", "typed_line").dropna().distinct()
    line = F.translate("typed_line", "０１２３４５６７８９", "0123456789")
    remainder = F.regexp_replace(
        F.regexp_replace(line, _CEP_PATTERN, " "), _NUMBER_MARKER_PATTERN, " "
    )
    parts = F.transform(
        F.split(remainder, _SEPARATOR_PATTERN), lambda part: F.split(fold(part), " ")
    )
    lines = lines.select(
        "request_id",
        typed_postal_code(F.regexp_extract(line, _CEP_PATTERN, 1)).alias("cep"),
        F.array_compact(parts).alias("parts"),
    )
    start_flags = F.flatten(
        F.transform("parts", lambda part: F.transform(part, lambda _, i: i == 0))
    )
    breaks = F.array_compact(
        F.transform(start_flags, lambda is_start, i: F.when(is_start & (i > 0), i + 1))
    )
    return lines.withColumns({"words": F.flatten("parts"), "breaks": breaks}).drop(
        "parts"
    )


def _match_known_names(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Return each line's ``hits``: the ``kind``, ``start`` and ``end`` of every known name in it.

    Word positions are 1-based and ends are exclusive. At each word, only the lengths of names
    starting with that word are tried, so the cost is linear in the length of the line.
    """
    vocabulary = materialize(
        names.unpivot([], list(_NAME_KINDS), "kind", "phrase").dropna().distinct()
    )
    lengths = vocabulary.groupBy(F.substring_index("phrase", " ", 1).alias("word")).agg(
        F.collect_set(F.size(F.split("phrase", " "))).alias("lengths")
    )
    words = lines.select("request_id", F.posexplode("words").alias("index", "word"))
    span = F.struct((F.col("index") + 1).alias("start"), "length")
    candidate_spans = (
        join_lookup_table(words, lengths, "word", "inner")
        .withColumn("length", F.explode("lengths"))
        .groupBy("request_id")
        .agg(F.collect_list(span).alias("tries"))
    )

    def extract_phrase(span: Column) -> Column:
        phrase = F.array_join(F.slice("words", span.start, span.length), " ")
        end = (span.start + span.length).alias("end")
        return F.struct(span.start.alias("start"), end, phrase.alias("phrase"))

    valid_spans = F.filter(
        "tries", lambda span: span.start + span.length <= F.size("words") + 1
    )
    phrase_rows = F.inline(F.transform(valid_spans, extract_phrase))
    phrases = lines.join(candidate_spans, "request_id").select(
        "request_id", phrase_rows
    )
    hits = F.collect_list(F.struct("kind", "start", "end")).alias("hits")
    return (
        join_lookup_table(phrases, vocabulary, "phrase", "inner")
        .groupBy("request_id")
        .agg(hits)
    )


def _find_locality(lines: DataFrame) -> DataFrame:
    """Add ``locality_start``, ``locality_end`` and ``uf_end``; the state follows the locality."""
    line_end = F.col("line_end")
    number_positions = F.transform(
        "words", lambda word, i: F.when(word.rlike(r"\A[0-9]+\z"), i + 1)
    )
    lines = lines.withColumns(
        {
            "line_end": F.size("words") + 1,
            "numbers": F.array_compact(number_positions),
            "states": _filter_hits("uf")["start"],
        }
    )

    def is_state_candidate(position: Column) -> Column:
        is_two_letters = F.try_element_at("words", position).rlike(r"\A[a-z]{2}\z")
        ends_part = (position == line_end - 1) | F.array_contains(
            "breaks", position + 1
        )
        return F.array_contains("states", position) | (ends_part & is_two_letters)

    # Streets are often named after towns, so a town must precede a state, or start or end the line.
    def score_hit(hit: Column) -> Column:
        has_state = is_state_candidate(hit.end)
        score = F.struct(
            has_state.alias("has_state"),
            (hit.end + has_state.cast("int") == line_end).alias("is_last"),
            (hit.end - hit.start).alias("length"),
            hit.alias("hit"),
        )
        return F.when(has_state | (hit.end == line_end) | (hit.start == 1), score)

    best_hit = F.array_max(F.transform(_filter_hits("locality"), score_hit))["hit"]
    state_pos = F.when(
        is_state_candidate(F.greatest(line_end - 1, F.lit(1))), line_end - 1
    )
    # If the street and number follow a separator, everything before it is the locality and state.
    first_break = F.array_min("breaks")
    street_follows = _longest_match_end("street", first_break, line_end).isNotNull() | (
        F.array_min("numbers") > first_break
    )
    locality_first = (
        street_follows & _longest_match_end("street", F.lit(1), line_end).isNull()
    )
    leading_locality_end = F.when(
        locality_first, first_break - is_state_candidate(first_break - 1).cast("int")
    )
    lines = lines.withColumns(
        {"listed": best_hit, "place_end": leading_locality_end}
    ).withColumn(
        "locality_end",
        F.coalesce(
            "listed.end", state_pos, "place_end", F.array_min("states"), line_end
        ),
    )

    # An unknown locality extends back from the state to the last separator or recognised field.
    end = F.col("locality_end")
    after_number = F.array_max(F.filter("numbers", lambda pos: pos < end)) + 1
    last_boundary = F.greatest(
        after_number,
        F.array_max(F.filter("breaks", lambda pos: pos < end)),
        _longest_match_end("neighbourhood", after_number, end),
        _longest_match_end("street", F.lit(1), end),
    )
    start = F.coalesce("listed.start", last_boundary, F.when(end < line_end, 1), end)
    uf_end = end + F.coalesce(is_state_candidate(end).cast("int"), F.lit(0))
    return lines.withColumns({"locality_start": start, "uf_end": uf_end})


def _find_street(lines: DataFrame) -> DataFrame:
    """Split the words before the locality, or else after the state, at the house number."""
    street_first = F.col("locality_start") > 1
    start = F.col("street_start")
    limit = F.col("limit")
    number_pos = F.col("number_at")
    lines = lines.withColumns(
        {
            "street_start": F.when(street_first, 1).otherwise(F.col("uf_end")),
            "limit": F.when(street_first, F.col("locality_start")).otherwise(
                F.col("line_end")
            ),
        }
    )
    # Digits within a known name, as in "rodovia br 101", are not the house number.
    lines = lines.withColumn(
        "named_until", F.coalesce(_longest_match_end("street", start, limit), start)
    )
    trailing_hits = _filter_hits(
        "neighbourhood",
        lambda hit: (hit.start >= F.col("named_until")) & (hit.end == limit),
    )
    lines = lines.withColumn(
        "named_from", F.coalesce(F.array_min(trailing_hits["start"]), limit)
    )
    number_candidates = F.filter(
        "numbers",
        lambda pos: (pos >= F.col("named_until")) & (pos < F.col("named_from")),
    )
    later_breaks = F.filter(
        "breaks", lambda pos: (pos > start) & (pos >= F.col("named_until"))
    )
    next_part_start = F.least(F.array_min(later_breaks), "named_from")
    lines = lines.withColumn("number_at", F.array_max(number_candidates)).withColumns(
        {
            "street_end": F.coalesce(number_pos, next_part_start),
            "neighbourhood_start": F.coalesce(number_pos + 1, next_part_start),
        }
    )
    # Without a trailing locality, only a known neighbourhood can be distinguished from a remark.
    after_number = F.col("neighbourhood_start")
    match_end = F.coalesce(
        _longest_match_end("neighbourhood", after_number, limit), after_number
    )
    return lines.withColumn(
        "neighbourhood_end", F.when(street_first, limit).otherwise(match_end)
    )


def _filter_hits(
    kind: str, condition: Callable[[Column], Column] = lambda hit: F.lit(True)
) -> Column:
    return F.filter("hits", lambda hit: (hit.kind == kind) & condition(hit))


def _longest_match_end(kind: str, start: Column, limit: Column) -> Column:
    """Return the end position of the longest known name that begins at ``start``, or null."""
    return F.array_max(
        _filter_hits(kind, lambda hit: (hit.start == start) & (hit.end <= limit))["end"]
    )


def _is_known_name(kind: str) -> Column:
    start = F.col(f"{kind}_start")
    end = F.col(f"{kind}_end")
    return _longest_match_end(kind, start, end).eqNullSafe(end)


def _text(start: Column | str, end: str) -> Column:
    start = F.col(start) if isinstance(start, str) else start
    return F.when(
        start < F.col(end),
        F.array_join(F.slice("words", start, F.col(end) - start), " "),
    )
