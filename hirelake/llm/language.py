"""Language identification using rank-order n-gram profiles.

A profile lists the most frequent n-grams of one to three characters, taken from lower-cased runs
of letters padded with a space on each side. The out-of-place distance between a document and a
language is the sum of the rank differences of the n-grams in the document's profile. An n-gram
missing from the language's profile incurs the maximum penalty, the full profile length. The
language with the smallest distance is predicted.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    create_map,
    desc,
    lit,
    regexp_count,
    row_number,
    sort_array,
    struct,
    try_element_at,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hirelake.functions.expressions import evaluate_once, unique_column_name
from hirelake.llm.batches import (
    Batches,
    make_batch_udf,
    rebatch_by_bytes,
    sanitize_text,
    with_struct_fields,
)

UNDETERMINED = "und"
LANGUAGE_GRAMS = 1000
DOCUMENT_GRAMS = 300
MAX_LANGUAGES = 1000
MIN_SCORE = 0.5

Profiles = Mapping[str, Sequence[str]]

# Each n-gram is packed into one integer, using this many bits per code point.
_BITS_PER_CHAR = 21
_CHARS_PER_CHUNK = 2**16
# Texts in another language with the same script get less than half of a language's typical score.
_MEDIAN_SCORE_RATIO = 0.55
# Scores are noisier below this many letters, so the threshold drops linearly to a minimum ratio.
_STABLE_SCORE_LETTERS = 100
_MIN_THRESHOLD_RATIO = 0.4
_GRAM_COUNT_SCHEMA = pa.schema(
    [("lang", pa.string()), ("gram", pa.int64()), ("count", pa.int64())]
)
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def learn_profiles(docs_df: DataFrame) -> dict[str, list[str]]:
    """Return the top ``LANGUAGE_GRAMS`` n-grams for each ``lang``, by descending frequency.

    Ties are ordered by length, then by code point. Rows with a null ``lang`` or no letters are
    ignored, and duplicate rows are counted each time. Raises ``ValueError`` if there are more
    than ``MAX_LANGUAGES`` labels.
    """
    labelled_df = docs_df.where("lang IS NOT NULL").select(
        "lang", sanitize_text("text").alias("text")
    )
    rank_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    profiles = (
        labelled_df.mapInArrow(
            _count_by_language, from_arrow_schema(_GRAM_COUNT_SCHEMA)
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= LANGUAGE_GRAMS)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "gram")))["gram"])
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    return {lang: [*map(_unpack_gram, grams)] for lang, grams in profiles}


def identify_language(docs_df: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, defined as 1 - distance / maximum possible distance.

    Predictions depend only on the full ``text``, so duplicate rows get the same result. Ties are
    broken by language name. The result is ``und`` with score 0 if the text is null or has no
    letters, or if there are no profiles. Existing ``lang_pred`` and ``score`` columns are
    replaced, and all others pass through.
    """
    return with_struct_fields(
        docs_df,
        _make_prediction_udf(profiles)(sanitize_text("text")),
        _PREDICTION_TYPE.names,
    )


def learn_min_scores(docs_df: DataFrame) -> dict[str, float]:
    """Calibrate a minimum score for each ``lang`` on held-out labelled texts.

    Profiles are trained on half of the texts and evaluated on the other half, with duplicates in
    the same split. Languages with no correctly identified held-out text are omitted.
    """
    labelled_df = docs_df.where("lang IS NOT NULL").select("lang", "text")
    is_held_out = xxhash64("text") % 2 == 0
    predictions_df = identify_language(
        labelled_df.where(is_held_out), learn_profiles(labelled_df[~is_held_out])
    )
    correct_by_lang = predictions_df.where("lang_pred = lang AND score > 0").groupBy(
        "lang"
    )
    medians = correct_by_lang.agg(F.median(F.round("score", 3))).collect()
    return {lang: _MEDIAN_SCORE_RATIO * median for lang, median in medians}


def keep_known_languages(
    docs_df: DataFrame,
    profiles: Profiles,
    min_score: float | Mapping[str, float] = MIN_SCORE,
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, filling null ``lang`` with the predicted language.

    ``min_score`` is a single threshold or a per-language mapping that defaults to ``MIN_SCORE``.
    It is lowered for texts under 100 letters, which are too short to distinguish related
    languages. Texts without letters are always dropped. With no profiles, all other rows are kept.
    """
    if not profiles:
        return docs_df.where(col("text").rlike(r"\p{L}"))
    temp_name = unique_column_name(docs_df, "prediction")
    prediction = col(temp_name)
    thresholds = (
        min_score
        if isinstance(min_score, Mapping)
        else dict.fromkeys(profiles, min_score)
    )
    entries = (
        lit(item)
        for lang in profiles
        for item in (lang, thresholds.get(lang, MIN_SCORE))
    )
    threshold = try_element_at(create_map(*entries), prediction["lang_pred"])
    num_letters = regexp_count(sanitize_text("text"), lit(r"\p{L}"))
    length_factor = (
        _MIN_THRESHOLD_RATIO
        + (1 - _MIN_THRESHOLD_RATIO) * num_letters / _STABLE_SCORE_LETTERS
    )
    meets_threshold = (prediction["score"] >= threshold) | (
        prediction["score"] >= threshold * length_factor
    )
    return (
        docs_df.withColumn(
            temp_name,
            evaluate_once(_make_prediction_udf(profiles)(sanitize_text("text"))),
        )
        .where((prediction["lang_pred"] != UNDETERMINED) & meets_threshold)
        .withColumn("lang", coalesce("lang", prediction["lang_pred"]))
        .drop(temp_name)
    )


def _unpack_gram(gram: int) -> str:
    code_points = (
        gram >> shift & 2**_BITS_PER_CHAR - 1
        for shift in (2 * _BITS_PER_CHAR, _BITS_PER_CHAR, 0)
    )
    return "".join(chr(code_point) for code_point in code_points if code_point)


def _pack_gram(gram: str) -> int:
    return sum(ord(char) << _BITS_PER_CHAR * i for i, char in enumerate(reversed(gram)))


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that preserves letters and maps non-letters to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.char.isalpha(code_points.view("U1")), code_points, ord(" ")
    ).astype(np.int64)


def _count_grams(text: str, letter_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct packed n-grams in ascending order, and their counts.

    Every letter is the middle of one trigram, so unigrams and bigrams are derived from trigrams.
    """
    padded, chunk_counts = f" {text.lower()} ", []
    for start in range(0, len(padded) - 1, _CHARS_PER_CHUNK):
        chunk = padded[start : start + _CHARS_PER_CHUNK + 2].encode("utf-32-le")
        code_points = letter_table.take(np.frombuffer(chunk, np.uint32))
        trigrams = (
            code_points[:-2] << _BITS_PER_CHAR | code_points[1:-1]
        ) << _BITS_PER_CHAR | code_points[2:]
        chunk_counts.append(np.unique(trigrams, return_counts=True))
    trigrams, counts = np.hstack(chunk_counts)
    char_mask, space = 2**_BITS_PER_CHAR - 1, ord(" ")
    is_letter = trigrams >> _BITS_PER_CHAR & char_mask != space
    trigrams = trigrams[is_letter]
    counts = counts[is_letter]
    ends_word = trigrams & char_mask == space
    end_bigrams = trigrams[ends_word] & 2 ** (2 * _BITS_PER_CHAR) - 1
    grams = np.concatenate(
        [
            trigrams >> _BITS_PER_CHAR & char_mask,
            trigrams >> _BITS_PER_CHAR,
            trigrams,
            end_bigrams,
        ]
    )
    unique_grams, inverse = np.unique(grams, return_inverse=True)
    weights = np.concatenate([counts, counts, counts, counts[ends_word]])
    return unique_grams, np.bincount(inverse, weights).astype(np.int64)


def _count_by_language(batches: Batches) -> Batches:
    letter_table = _build_letter_table()
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in rebatch_by_bytes(
                [batch["text"].filter(pc.equal(batch["lang"], lang))], 2**22
            ):
                grams, counts = _count_grams(" ".join(texts.to_pylist()), letter_table)
                yield pa.record_batch(
                    [pa.repeat(lang, len(grams)), grams, counts], _GRAM_COUNT_SCHEMA
                )


def _make_prediction_udf(profiles: Profiles):
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letter_table = _build_letter_table()
        languages = sorted(profiles)
        packed_profiles = [
            [*map(_pack_gram, profiles[lang][:LANGUAGE_GRAMS])] for lang in languages
        ]
        # The last row is a sentinel for unknown n-grams, which get the maximum penalty at any rank.
        vocabulary = np.array(
            [*sorted(set().union(*packed_profiles)), np.iinfo(np.int64).max]
        )
        ranks = np.full(
            (len(vocabulary), len(languages)), LANGUAGE_GRAMS + DOCUMENT_GRAMS, np.int16
        )
        for lang_index, grams in enumerate(packed_profiles):
            ranks[vocabulary.searchsorted(grams), lang_index] = np.arange(len(grams))

        def predict(text: str) -> tuple[str, float]:
            grams, counts = _count_grams(text, letter_table)
            if not len(grams) or not languages:
                return UNDETERMINED, 0.0
            profile = grams[np.argsort(-counts, kind="stable")[:DOCUMENT_GRAMS]]
            indices = vocabulary.searchsorted(profile)
            lang_ranks = ranks[np.where(vocabulary[indices] == profile, indices, -1)]
            rank_diffs = np.minimum(
                np.abs(lang_ranks - np.arange(len(profile))[:, None]), LANGUAGE_GRAMS
            )
            distances = rank_diffs.sum(axis=0) / (LANGUAGE_GRAMS * len(profile))
            return languages[distances.argmin()], 1 - distances.min()

        for batch in batches:
            yield pa.array([predict(text.as_py()) for text in batch], _PREDICTION_TYPE)

    return make_batch_udf(predict_batches, _PREDICTION_TYPE)
