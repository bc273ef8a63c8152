"""Redaction of personal data from text, along with terms that could re-identify it.

Based on Sánchez and Batet (2016). Each address or number found by :mod:`skyweave.llm.personal_data` is a protected
entity ``c`` with information content ``-log p(c)``. The information that a term ``t`` discloses about it is their
pointwise mutual information ``log(p(c, t) / (p(c) p(t)))``, where ``p`` is the fraction of documents that mention the
entity, contain the term, or contain the term near the entity. A term that discloses nearly all of an entity's
information, such as a rare surname, is generalised to its prefix (stem). If the stem also reaches the threshold, the
term is removed. Every entity is scored, even if only one document mentions it. A person may have several addresses and
numbers, so a term that occurs near only a few entities is also scored against their union.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    ln,
    struct,
    try_divide,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from skyweave.llm.arrays import distinct, to_list_column, count_pairs
from skyweave.llm.personal_data import PREFILTER_PATTERN, Span, find_personal_data
from skyweave.llm.tasks import Columns, map_texts, make_text_udf
from skyweave.llm.words import WHITESPACE_AND_PUNCTUATION, Words
from skyweave.operators.joins import broadcast_if_small, lookup_join
from skyweave.sources.scratch import materialize

GENERALISED, REMOVED = "generalised", "removed"

# Sentinel term for rows that count the documents mentioning an entity.
_ANY_TERM = 0
# Sentinel entity for rows that count the documents containing a term near any entity.
_ANY_ENTITY = -1
_BITMAP_BITS = 26


@dataclass(frozen=True)
class DisclosureLimits:
    """Redaction thresholds. A term is near an entity if it is within ``window_terms`` of it. A term that discloses at
    least ``max_disclosure`` of the entity's information is redacted in documents that mention the entity, and in all
    documents once it occurs near the entity in ``min_documents``. A term near at most ``entities_per_person`` entities
    is also scored against their union. Generalised terms keep their first ``stem_characters`` characters.
    """

    window_terms: int = 8
    min_documents: int = 2
    max_disclosure: float = 0.95
    stem_characters: int = 3
    entities_per_person: int = 4


def sanitise(
    docs: DataFrame, limits: DisclosureLimits = DisclosureLimits()
) -> DataFrame:
    """Return ``docs`` with sanitised ``text`` and the redacted ``spans`` (kind, start, end) of the original text.

    Entities become ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``; disclosing terms become ``abc*`` or
    ``[REMOVED]``. Terms are split on whitespace and ASCII punctuation and compared with A-Z lowercased.
    Spans use code point offsets, are end-exclusive and are sorted by start. Overlapping entities are all listed and
    share one placeholder.

    All rows and other columns are preserved; an existing ``spans`` column is replaced. Null text stays null and has
    no spans. Duplicate rows count as separate documents.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    doc_terms = _disclosing_terms_per_text(
        texts, find_disclosing_terms(texts, limits), limits
    )
    keyed_docs = docs.drop("spans").select(
        struct("*").alias("row"), _digest().alias("digest")
    )
    joined = keyed_docs.join(
        broadcast_if_small(doc_terms, doc_terms.select(explode("terms")).count()),
        "digest",
        "left",
    )

    def redact_batch(raw_texts: pa.Array, term_entity_lists: pa.Array) -> Columns:
        redacted_texts, span_lists = [], []
        for text, term_entity_pairs in zip(
            _decode_texts(raw_texts), term_entity_lists.to_pylist()
        ):
            spans = find_personal_data(text)
            if term_entity_pairs and (
                terms := _terms_to_change(text, spans, term_entity_pairs)
            ):
                spans = sorted(
                    spans + _find_term_spans(text, spans, terms, limits),
                    key=lambda span: span.start,
                )
            redacted_texts.append(_redact_spans(text, spans, limits) if spans else None)
            span_lists.append(spans)
        return {"text": redacted_texts, "spans": span_lists}

    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    redactions = joined.select(
        "row",
        make_text_udf(spark, redact_batch, schema)("row.text", "terms").alias("change"),
    )
    redacted_row = col("row").withField("text", coalesce("change.text", "row.text"))
    return redactions.select(redacted_row.alias("row"), "change.spans").select(
        "row.*", "spans"
    )


def find_disclosing_terms(
    docs: DataFrame, limits: DisclosureLimits = DisclosureLimits()
) -> DataFrame:
    """Return the ``term`` fingerprint and highest ``disclosure`` (up to 1) of terms and stems that reach the threshold.

    Each row applies to documents that mention its ``entity``, or to all documents if ``entity`` is null.
    An entity that every document mentions carries no information, and so has no disclosing terms.
    """
    texts = docs.select("text")
    context_terms = map_texts(
        texts.filter(col("text").rlike(PREFILTER_PATTERN)),
        lambda chunk: _extract_entity_contexts(chunk["text"], limits),
        "entity bigint, terms array<bigint>",
    ).select("entity", explode("terms").alias("term"))
    cooccurrences = materialize(context_terms.groupBy("entity", "term").count())
    entity_counts = cooccurrences.filter(col("term") == _ANY_TERM).selectExpr(
        "entity", "count AS n_entity"
    )

    term_counts = (
        _terms_per_text(texts, cooccurrences, limits)
        .groupBy("term")
        .agg(count("*").alias("n_term"))
    )
    n_documents = texts.count()
    term_counts = materialize(term_counts)

    def score_disclosure(cooccurrence_col: str, entity_count_col: str) -> Column:
        information = greatest(ln(n_documents / col(entity_count_col)), lit(0))
        return try_divide(
            information + ln(col(cooccurrence_col) / col("n_term")), information
        )

    pairs = cooccurrences.join(entity_counts, "entity")
    # The sum of per-entity counts is an upper bound on the number of documents mentioning any of a term's entities.
    entity_totals = pairs.groupBy("term").agg(
        count("*").alias("n_entities"), F.sum("n_entity").alias("n_person")
    )
    joint_scores = (
        entity_totals.filter(col("n_entities").between(2, limits.entities_per_person))
        .join(cooccurrences.filter(col("entity") == _ANY_ENTITY), "term")
        .join(term_counts, "term")
        .select("term", score_disclosure("count", "n_person").alias("jointly"))
    )
    scored = lookup_join(
        pairs, term_counts.join(joint_scores, "term", "left"), ["term"]
    )
    scored = scored.withColumn(
        "disclosure", greatest(score_disclosure("count", "n_entity"), "jointly")
    )
    disclosing_pairs = scored.filter(col("disclosure") >= limits.max_disclosure)
    entity_scope = when(col("count") < limits.min_documents, col("entity")).alias(
        "entity"
    )
    return materialize(
        disclosing_pairs.groupBy("term", entity_scope).agg(
            F.max("disclosure").alias("disclosure")
        )
    )


def _digest() -> Column:
    """Return a 128-bit hash of the ``text`` column."""
    return struct(xxhash64("text").alias("high"), xxhash64(lit(1), "text").alias("low"))


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def _extract_terms(
    texts: pa.Array, limits: DisclosureLimits
) -> tuple[Words, np.ndarray]:
    """Return the terms and a two-row array of term fingerprints and stem fingerprints."""
    words = Words(texts, lower=True, separators=WHITESPACE_AND_PUNCTUATION)
    return words, np.stack(
        [words.fingerprints, words.stems(limits.stem_characters)]
    ).view(np.int64)


def _extract_entity_contexts(texts: pa.Array, limits: DisclosureLimits) -> Columns:
    """For each text, return the distinct non-entity terms and stems near each entity, plus their union."""
    words, fingerprints = _extract_terms(texts, limits)
    starts, ends = words.character_spans(np.arange(len(words)), np.arange(len(words)))
    entities, term_lists = [], []
    for text, first, stop in zip(
        _decode_texts(texts), words.offsets, words.offsets[1:]
    ):
        spans, contexts = find_personal_data(text), {}
        outside_mask, bounds = _mask_terms_outside_spans(
            spans, starts[first:stop], ends[first:stop]
        )
        for span, (low, high) in zip(spans, bounds):
            window = np.arange(
                max(low - limits.window_terms, 0),
                min(high + limits.window_terms, stop - first),
            )
            context = contexts.setdefault(
                _entity_fingerprint(span.kind, text[span.start : span.end]), {_ANY_TERM}
            )
            context.update(
                fingerprints[:, first + window[outside_mask[window]]].ravel().tolist()
            )
        contexts[_ANY_ENTITY] = set().union(*contexts.values()) - {_ANY_TERM}
        entities += contexts
        term_lists += map(list, contexts.values())
    return {"entity": entities, "terms": term_lists}


def _entity_fingerprint(kind: str, raw_value: str) -> int:
    """Hash an entity, ignoring separators in card and phone numbers and case in addresses."""
    normalised = (
        "".join(filter(str.isdigit, raw_value))
        if kind in ("card", "phone")
        else raw_value.lower()
    )
    return xxh3_64_intdigest(f"{kind}:{normalised}".encode()) >> 1


def _mask_terms_outside_spans(
    spans: list[Span], starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return a mask of the terms that overlap no span, and the range of term indices that each span overlaps."""
    bounds = [
        (ends.searchsorted(span.start, "right"), starts.searchsorted(span.end))
        for span in spans
    ]
    outside_mask = np.ones(len(starts), bool)
    for low, high in bounds:
        outside_mask[low:high] = False
    return outside_mask, bounds


def _terms_per_text(
    texts: DataFrame, target_terms: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    """Return a (``digest``, ``term``) row for each target term or stem in a text, with possible false positives.

    A fixed-size bitmap prefilters terms to keep the scan output small regardless of the number of target terms.
    """
    slot_expr = f"shiftrightunsigned(term, {64 - _BITMAP_BITS})"
    term_bits = target_terms.selectExpr(
        f"{slot_expr} div 64 AS cell", f"shiftleft(1L, int({slot_expr} % 64)) AS bit"
    )
    nonzero_cells = term_bits.groupBy("cell").agg(bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << _BITMAP_BITS - 6, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def find_candidates(chunk: pa.RecordBatch) -> Columns:
        words, fingerprints = _extract_terms(chunk["text"], limits)
        slots = fingerprints >> 64 - _BITMAP_BITS & (1 << _BITMAP_BITS) - 1
        in_bitmap = broadcast_bitmap.value[slots >> 6] >> (slots & 63) & 1 == 1
        terms = fingerprints[in_bitmap]
        unique_indices, term_codes = distinct(terms)
        row_indices, term_codes, _ = count_pairs(
            words.text_numbers[in_bitmap.nonzero()[1]], term_codes
        )
        offsets = np.searchsorted(row_indices, np.arange(len(chunk) + 1))
        return {
            "digest": chunk["digest"],
            "terms": to_list_column(terms[unique_indices][term_codes], offsets),
        }

    schema = "digest struct<high: bigint, low: bigint>, terms array<bigint>"
    candidates = map_texts(
        texts.select("text", _digest().alias("digest")), find_candidates, schema
    )
    return candidates.select("digest", explode("terms").alias("term"))


def _disclosing_terms_per_text(
    texts: DataFrame, disclosing_terms: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    """Return the ``digest`` of each text containing disclosing terms or stems, with its (term, entity) ``terms``."""
    matches = _terms_per_text(texts, disclosing_terms, limits).join(
        broadcast_if_small(disclosing_terms), "term"
    )
    return materialize(
        matches.groupBy("digest").agg(
            collect_set(struct("term", "entity")).alias("terms")
        )
    )


def _terms_to_change(
    text: str, entity_spans: list[Span], term_entity_pairs: list[dict]
) -> list[int]:
    """Return the terms that are redacted in all documents or that disclose an entity mentioned in this text."""
    mentioned_entities = {
        _entity_fingerprint(span.kind, text[span.start : span.end])
        for span in entity_spans
    }
    return [
        pair["term"]
        for pair in term_entity_pairs
        if pair["entity"] is None or pair["entity"] in mentioned_entities
    ]


def _find_term_spans(
    text: str,
    entity_spans: list[Span],
    disclosing_terms: list[int],
    limits: DisclosureLimits,
) -> list[Span]:
    words, fingerprints = _extract_terms(pa.array([text]), limits)
    starts, ends = words.character_spans(np.arange(len(words)), np.arange(len(words)))
    term_discloses, stem_discloses = np.isin(fingerprints, disclosing_terms)
    redact_indices = np.flatnonzero(
        term_discloses & _mask_terms_outside_spans(entity_spans, starts, ends)[0]
    )
    return [
        Span(
            REMOVED if stem_discloses[i] else GENERALISED, int(starts[i]), int(ends[i])
        )
        for i in redact_indices
    ]


def _redact_spans(text: str, spans: list[Span], limits: DisclosureLimits) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            stem = text[start:end][: limits.stem_characters]
            parts += [
                text[cursor:start],
                f"{stem}*" if kind == GENERALISED else f"[{kind.upper()}]",
            ]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
