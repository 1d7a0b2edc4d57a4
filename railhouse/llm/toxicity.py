"""Document toxicity grading by ordinal regression on words and word stems.

A term is a lowercased word followed by a space, or a word prefix (stem), which matches inflected
forms of an insult. Its feature is ``log(1 + count)`` over the whole text. Term weights are
non-negative, so abuse cannot be hidden by padding it with harmless text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.llm import ordinal, ragged
from railhouse.llm.columns import (
    bounded_sample,
    sanitize_text,
    unique_column_name,
    with_struct_fields,
)
from railhouse.llm.execution import (
    map_columns,
    materialize_with_shuffle_cleanup,
    apply_arrow_udf,
)
from railhouse.llm.ordinal import SparseRows

STEM_LENGTHS = (4, 5, 6, 7)
MAX_SEVERITY = 0.5

# A candidate term must occur in this many distinct toxic texts and reach this z-score.
_MIN_SUPPORT = 2
_MIN_Z_SCORE = 3.5
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with one weight per term, shared across the ascending grade thresholds."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade > k)`` for each text and threshold."""
        features = _log_scale_counts(
            _term_counts(texts, pa.array(list(self.weights), pa.string()))
        )
        scores = features.times(np.array(list(self.weights.values())))
        return ordinal.exceedance(scores, np.array(self.thresholds))


def fit_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    escalate_at: Sequence[int] = (),
    max_examples: int = 20_000,
    max_terms: int = 2_000,
    penalty: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SeverityModel:
    """Fit the model on at most ``max_examples`` labelled documents. Grade 0 is non-toxic.

    Spark counts the terms in those documents and selects the ``max_terms`` most associated with
    toxicity. Only their counts are collected for the fit. ``penalty`` is the regularisation
    strength for a term at the significance cutoff; more significant terms are penalised less.

    For binary labels, ``escalate_at`` derives grades: a toxic document goes up one grade for each
    of these thresholds that its abusive word count reaches. An initial fit on the binary labels
    identifies the abusive words.

    Labels with a null id or a null or negative grade are ignored. Examples are deduplicated by id
    and by text, keeping the highest grade. With no toxic example, nothing is rated toxic.
    """
    examples = _select_training_examples(
        documents, labels, grade_column, max_examples, id_column, text_column
    )
    candidates = _candidate_terms(examples, max_terms)
    penalties = {
        term: penalty * (_MIN_Z_SCORE / z) ** 2 for term, z in candidates.items()
    }
    model = _fit_ordinal_model(examples, penalties)
    if escalate_at:
        model = _fit_ordinal_model(
            examples, {term: penalties[term] for term in model.weights}, escalate_at
        )
    return model


def with_severity(
    documents: DataFrame, model: SeverityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace three prediction columns, computed from the full text without a shuffle.

    ``severity`` is the expected grade, ``grade`` the median grade, and ``toxic_probability`` the
    probability of a grade above 0. A null or empty text is scored as a text with no known terms.
    """
    names = ("severity", "grade", "toxic_probability")
    predictions = _predict_severity(documents, model, text_column)
    return with_struct_fields(documents, predictions, **dict(zip(names, names)))


def drop_toxic(
    documents: DataFrame,
    model: SeverityModel,
    max_severity: float = MAX_SEVERITY,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose expected severity is at most ``max_severity``, unchanged."""
    rating_column = unique_column_name(documents, "rating")
    rated_df = documents.withColumn(
        rating_column, _predict_severity(documents, model, text_column)
    )
    return rated_df.filter(F.col(rating_column)["severity"] <= max_severity).drop(
        rating_column
    )


def _predict_severity(
    documents: DataFrame, model: SeverityModel, text_column: str
) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        exceedance_probs = model.exceedance(texts)
        fields = {
            "severity": exceedance_probs.sum(axis=1),
            "grade": (exceedance_probs > 0.5).sum(axis=1, dtype=np.int32),
            "toxic_probability": exceedance_probs[:, :1].sum(axis=1),
        }
        return pa.record_batch(fields).to_struct_array()

    schema = "severity double, grade int, toxic_probability double"
    return apply_arrow_udf(
        documents,
        predict_batch,
        schema,
        sanitize_text(text_column),
        slice_bytes=_SLICE_BYTES,
    )


def _select_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    grade_column: str,
    limit: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return at most ``limit`` distinct texts with their grades."""
    grades = (
        labels.select(
            F.col(id_column).alias("id"), F.col(grade_column).cast("int").alias("grade")
        )
        .filter("id IS NOT NULL AND grade >= 0")
        .groupBy("id")
        .agg(F.max("grade").alias("grade"))
    )
    texts = documents.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    return materialize_with_shuffle_cleanup(
        texts.join(F.broadcast(bounded_sample(grades, limit, "id")), "id")
        .groupBy("id", "grade")
        .agg(F.max("text").alias("text"))
        .groupBy(F.xxhash64("text"))
        .agg(F.max("text").alias("text"), F.max("grade").alias("grade"))
        .select("text", "grade")
    )


def _candidate_terms(examples: DataFrame, limit: int) -> dict[str, float]:
    """Return the terms whose share of toxic texts is above average, with their z-scores.

    A stem is dropped as redundant if a longer term occurs in exactly the same texts, so "path"
    does not become a proxy for "pathetic".
    """

    def count_document_frequencies(texts: pa.Array, grades: pa.Array) -> dict:
        chunks = pc.ascii_split_whitespace(texts).flatten().unique()
        terms = (
            _extract_terms(_tokenize_words(chunks).flatten().unique())
            .flatten()
            .unique()
        )
        term_matrix = _term_counts(texts, terms)
        is_toxic = grades.to_numpy()[term_matrix.rows] > 0
        return {
            "term": terms,
            "texts": np.bincount(term_matrix.columns, minlength=len(terms)),
            "toxic": np.bincount(term_matrix.columns[is_toxic], minlength=len(terms)),
        }

    counts = materialize_with_shuffle_cleanup(
        map_columns(
            examples, count_document_frequencies, "term string, texts long, toxic long"
        )
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    base_rate = counts.selectExpr(
        "coalesce((sum(toxic) + 1) / (sum(texts) + 2), 0.5d)"
    ).first()[0]
    expected = F.col("texts") * base_rate
    z_score = (F.col("toxic") - expected) / F.sqrt(expected * (1 - base_rate))
    significant_df = counts.filter(
        (F.col("toxic") >= _MIN_SUPPORT) & (z_score >= _MIN_Z_SCORE)
    )
    top_terms = (
        significant_df.orderBy(z_score.desc(), "term")
        .select("term", "texts", z_score)
        .take(limit)
    )
    redundant = {
        (term[:end], doc_freq)
        for term, doc_freq, _ in top_terms
        for end in range(len(term))
    }
    return {
        term: z for term, doc_freq, z in top_terms if (term, doc_freq) not in redundant
    }


def _fit_ordinal_model(
    examples: DataFrame, penalties: dict[str, float], escalate_at: Sequence[int] = ()
) -> SeverityModel:
    terms = pa.array(list(penalties), pa.string())

    def build_sparse_rows(texts: pa.Array, grades: pa.Array) -> dict:
        counts = _term_counts(texts, terms)
        offsets = np.searchsorted(counts.rows, np.arange(len(texts) + 1))
        return {
            "grade": (
                _escalate_grades(grades, texts, terms, escalate_at)
                if escalate_at
                else grades
            ),
            "terms": ragged.build_list_array(offsets, counts.columns.astype(np.int32)),
            "counts": ragged.build_list_array(offsets, counts.values.astype(np.int32)),
        }

    features_df = map_columns(
        examples, build_sparse_rows, "grade int, terms array<int>, counts array<int>"
    )
    grades, columns, values = (
        column.combine_chunks() for column in features_df.toArrow().columns
    )
    counts = SparseRows(
        ragged.offsets_to_parent_indices(ragged.get_list_offsets(columns)),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
        (len(grades), len(terms)),
    )
    penalty_vector = np.array(list(penalties.values()))
    weights, thresholds = ordinal.fit(
        _log_scale_counts(counts), grades.to_numpy(), penalty_vector
    )
    positive_weights = {
        term: weight for term, weight in zip(penalties, weights.tolist()) if weight > 0
    }
    return SeverityModel(positive_weights, tuple(thresholds.tolist()))


def _escalate_grades(
    grades: pa.Array, texts: pa.Array, terms: pa.Array, thresholds: Sequence[int]
) -> pa.Array:
    """Increment each toxic text's grade once per threshold that its abusive word count reaches."""
    abusive_counts = np.diff(
        ragged.get_list_offsets(_lookup_term_indices(texts, terms, per_word=1))
    )
    base_grades = grades.to_numpy()
    increments = np.searchsorted(sorted(thresholds), abusive_counts, side="right")
    return pa.array(base_grades + increments * (base_grades > 0), pa.int32())


def _term_counts(texts: pa.Array, terms: pa.Array) -> SparseRows:
    """Build a sparse document-term count matrix."""
    matches = _lookup_term_indices(texts, terms)
    width = max(len(terms), 1)
    flat_indices = (
        ragged.offsets_to_parent_indices(ragged.get_list_offsets(matches)) * width
        + matches.flatten().to_numpy()
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return SparseRows(*np.divmod(flat_indices, width), counts, (len(texts), len(terms)))


def _lookup_term_indices(
    texts: pa.Array, terms: pa.Array, per_word: int | None = None
) -> pa.ListArray:
    """Return the indices in ``terms`` matched by each text, at most ``per_word`` for each word."""

    def lookup_words(words: pa.Array) -> pa.ListArray:
        word_terms = _extract_terms(words)
        indices = pc.index_in(word_terms.flatten(), terms)
        matches = ragged.build_lists_without_nulls(
            ragged.get_list_offsets(word_terms), indices
        )
        return matches if per_word is None else pc.list_slice(matches, 0, per_word)

    chunks = pc.ascii_split_whitespace(texts)
    return ragged.flat_map(
        chunks,
        lambda unique_chunks: ragged.flat_map(
            _tokenize_words(unique_chunks), lookup_words
        ),
    )


def _tokenize_words(chunks: pa.Array) -> pa.ListArray:
    """Split chunks into lowercased runs of letters, marks and digits. Most only need trimming."""
    trimmed = pc.ascii_trim(pc.utf8_lower(chunks), "!\"#$%&'()*,.:;?")
    return ragged.apply_by_mask(
        trimmed,
        pc.utf8_is_alnum(trimmed).to_numpy(zero_copy_only=False),
        ragged.singletons,
        lambda non_alnum: pc.split_pattern_regex(non_alnum, r"[^\pL\pM\pN]+"),
    )


def _extract_terms(words: pa.Array) -> pa.ListArray:
    """Return each word's terms: the word itself and every stem that it is long enough for."""
    word_lengths = pc.utf8_length(words).to_numpy()
    forms = [pc.binary_join_element_wise(words, "", " ")]
    forms += [pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS]
    long_enough = word_lengths[:, None] >= np.array([1, *STEM_LENGTHS])
    word_indices, form_indices = np.nonzero(long_enough)
    terms = pa.concat_arrays(forms).take(form_indices * len(words) + word_indices)
    return ragged.build_list_array(
        ragged.lengths_to_offsets(long_enough.sum(axis=1)), terms
    )


def _log_scale_counts(counts: SparseRows) -> SparseRows:
    return counts._replace(values=np.log1p(counts.values))
