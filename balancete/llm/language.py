"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1/-1 values. For each codeword position, a binary classifier over hashed byte
n-grams separates the +1 languages from the -1 languages. A text is assigned to the codeword nearest to the
classifiers' margins, which tolerates errors in individual classifiers. Decoding is loss-weighted (Escalera, Pujol and
Radeva, 2008): each position's logistic loss is weighted by its classifier's reliability on that language.

The classifiers are trained on executors, on partitions of a bounded sample, and the resulting weights are averaged
(Zinkevich et al., 2010). Prediction is a single pass over the full texts, with no shuffle.
"""

import math
from bisect import bisect_right
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete import storage
from balancete.functions.columns import lot
from balancete.llm.arrays import lengths_to_bounds, to_buffer, to_lists
from balancete.llm.frames import map_blocks, to_valid_utf8, with_struct_fields
from balancete.llm.logistic import sigmoid
from balancete.llm.text import SPACE, WordSpans

UNDETERMINED_LANGUAGE = "und"
# Maximum number of codeword positions per bit needed to index the languages.
POSITIONS_PER_BIT = 20
BYTE_NGRAM_SIZES = (2, 3, 4)
FEATURE_BITS = 14
NUM_FEATURES = 2**FEATURE_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

EXAMPLES_PER_PARTITION = 2_000
EPOCHS, MINIBATCH, LEARNING_RATE = 4, 32, 0.5
# Each example is augmented with a random excerpt of up to this many words, so the model also handles short texts.
EXCERPT_WORDS = 8

# Codewords differ in about half their positions, so twice a difference in distance is one classifier's log odds.
MIN_INVERSE_TEMPERATURE = 2.0
# With many languages, individual classifiers have low confidence even though the ensemble is accurate. Up to this
# many examples, and at most a tenth of the sample, are held out to calibrate the scores.
CALIBRATION_EXAMPLES = 500
# Maximum number of text-to-codeword distances held in memory at once.
MAX_DISTANCE_CELLS = 2**21

PREDICTION_TYPE = "struct<lang_pred: string, score: double, ambiguous: boolean>"

# Treat non-letter ASCII bytes as word separators.
_LETTER_LOOKUP = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else SPACE for byte in range(256)],
    np.uint8,
)


def build_codewords(count: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for up to six languages, otherwise a Hadamard code.

    Up to 128 languages, all Hadamard columns are used and any two rows differ in over half their positions. Beyond
    that, a random subset of columns, logarithmic in `count`, is used and any two rows still differ in about a third.
    """
    languages = np.arange(count, dtype=np.int32)[:, None]
    if count <= 6:
        bits = np.arange(1, 2 ** max(count - 1, 0)) >> languages & 1
    else:
        n_bits = (count - 1).bit_length()
        columns = (
            np.sort(
                np.random.default_rng(0).permutation(2**n_bits - 1)[
                    : POSITIONS_PER_BIT * n_bits
                ]
            )
            + 1
        )
        bits = np.bitwise_count(columns.astype(np.int32) & languages) & 1
    return 2 * bits.astype(np.float32) - 1


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed n-grams for a small batch of texts."""
    max_n = max(BYTE_NGRAM_SIZES)
    data, bounds = to_buffer(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), " " * (max_n - 1), " ")
    )
    letters = _LETTER_LOOKUP[data]
    windows = np.ndarray(len(letters) - max_n + 1, "<u4", letters, strides=1)
    hashed = [
        ((windows << 8 * (max_n - n)) + n) * HASH_MULTIPLIER >> (32 - FEATURE_BITS)
        for n in BYTE_NGRAM_SIZES
    ]
    # N-grams that start with two separators carry no signal, so count them in an extra bin that is then dropped.
    blank_indices = np.flatnonzero(windows & 0xFFFF == SPACE * 0x101)
    for bins in hashed:
        bins[blank_indices] = NUM_FEATURES
    counts = np.empty((len(texts), NUM_FEATURES), np.float32)
    for row, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:] - max_n)):
        counts[row] = np.bincount(
            np.concatenate([bins[start:stop] for bins in hashed]),
            minlength=NUM_FEATURES + 1,
        )[:-1]
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    return np.vstack(
        [
            _extract_features(texts[i : i + MINIBATCH]) @ weights
            for i in range(0, len(texts), MINIBATCH)
        ]
    )


def compute_loss_weighted_distances(
    margins: np.ndarray, codewords: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Return the distance from each row of margins to each codeword, weighted by reliabilities normalized to sum to 1."""
    weights = reliability / reliability.sum(axis=1, keepdims=True)
    return (
        np.logaddexp(0, -margins) @ (weights * (codewords > 0)).T
        + np.logaddexp(0, margins) @ (weights * (codewords < 0)).T
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC model, with `weights` indexed by (feature, position) and `reliability` by (language, position).

    `sharpness` is the inverse temperature that converts a difference in distance to log odds.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    reliability: np.ndarray
    sharpness: float = MIN_INVERSE_TEMPERATURE

    @cached_property
    def code(self) -> np.ndarray:
        """The code matrix, with one codeword per language."""
        return build_codewords(len(self.languages))

    def predict(self, texts: pa.Array, min_lead: float) -> pa.Array:
        """Return a PREDICTION_TYPE struct for each text in a block."""
        batch_size = MAX_DISTANCE_CELLS // (len(self.languages) + 1) + 1
        return pa.concat_arrays(
            [
                self._decode(texts[i : i + batch_size], min_lead)
                for i in range(0, len(texts), batch_size)
            ]
        )

    def _decode(self, texts: pa.Array, min_lead: float) -> pa.Array:
        # The last column represents "undetermined" and always has zero probability.
        probs = np.zeros((len(texts), len(self.languages) + 1))
        if self.languages:
            margins = _compute_margins(texts, self.weights).astype(np.float64)
            logits = -self.sharpness * compute_loss_weighted_distances(
                margins, self.code, self.reliability
            )
            probs[:, :-1] = np.exp(
                logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
            )
        probs[
            ~pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        ] = 0
        score = probs.max(axis=1)
        runner_up = np.sort(probs, axis=1)[:, :-1].max(axis=1, initial=0)
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        predicted = labels.take(
            np.where(score > 0, probs.argmax(axis=1), len(self.languages))
        )
        ambiguous = score - runner_up < min_lead
        return pa.StructArray.from_arrays(
            [predicted, score, ambiguous], ["lang_pred", "score", "ambiguous"]
        )


def _sample_excerpts(texts: pa.Array, rng: np.random.Generator) -> pa.Array:
    words = WordSpans(texts)
    starts = words.bounds[:-1] + rng.integers(words.counts)
    stops = np.minimum(
        starts + rng.integers(1, EXCERPT_WORDS + 1, len(texts)), words.bounds[1:]
    )
    return pa.array(words.phrases(starts, stops), pa.string())


def _train_partition(examples: pa.Table, codewords: np.ndarray) -> pa.Table:
    """Fit a logistic regression for all codeword positions at once with AdaGrad. Deterministic for the same examples."""
    examples = examples.sort_by("lot")
    rng = np.random.default_rng(0)
    texts = examples["text"].combine_chunks()
    targets = (codewords > 0)[examples["language"].to_numpy()]
    weights = np.zeros((NUM_FEATURES, codewords.shape[1]), np.float32)
    squared_gradient_sum = np.full_like(weights, 0.01)
    for _ in range(EPOCHS):
        for batch_indices in np.array_split(
            rng.permutation(len(texts)), math.ceil(len(texts) / MINIBATCH)
        ):
            batch_texts = texts.take(batch_indices)
            features = _extract_features(
                pa.concat_arrays([batch_texts, _sample_excerpts(batch_texts, rng)])
            )
            gradient = features.T @ (
                sigmoid(features @ weights) - np.tile(targets[batch_indices], (2, 1))
            )
            squared_gradient_sum += gradient**2
            weights -= LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    bounds = lengths_to_bounds(np.full(NUM_FEATURES, codewords.shape[1]))
    return pa.table(
        {
            "feature": np.arange(NUM_FEATURES),
            "weights": to_lists(weights.ravel(), bounds),
        }
    )


def _average_vectors_by_row(
    df: DataFrame, index_col: str, vectors: Column, shape: tuple[int, int]
) -> np.ndarray:
    """Return a matrix with the element-wise mean of the vectors for each row index."""
    means = F.array(*(F.avg(F.col("values")[i]) for i in range(shape[1]))).alias(
        "means"
    )
    table = (
        df.select(index_col, vectors.alias("values"))
        .groupBy(index_col)
        .agg(means)
        .toArrow()
        .sort_by(index_col)
    )
    return pc.list_flatten(table["means"]).to_numpy().astype(np.float32).reshape(shape)


def _compute_sample_quotas(
    sizes: np.ndarray, max_per_language: int, max_examples: int
) -> np.ndarray:
    """Return each language's sample size, using the highest per-language cap that satisfies both limits."""
    limits = range(1, max_per_language + 1)
    return np.minimum(
        sizes,
        bisect_right(
            limits, max_examples, key=lambda limit: np.minimum(sizes, limit).sum()
        ),
    )


def _sample_by_language(
    valid_df: DataFrame, sizes: pa.Table, quotas: np.ndarray
) -> DataFrame:
    """Sample each language's quota of distinct texts, with a `language` index and training `part` (null if held out)."""
    plan = {
        "language": np.arange(len(sizes)),
        "quota": quotas,
        "first": lengths_to_bounds(quotas)[:-1],
    }
    plan = valid_df.sparkSession.createDataFrame(
        pa.table({"lang": sizes["lang"], "size": sizes["size"], **plan})
    )
    index = F.col("first") + F.col("number")
    stride = max(10, math.ceil(quotas.sum() / CALIBRATION_EXAMPLES))
    partition = F.when(
        (F.col("number") == 1) | (lot(index) * stride >= 1),
        index % math.ceil(quotas.sum() / EXAMPLES_PER_PARTITION),
    )
    return (
        valid_df.join(F.broadcast(plan), "lang")
        .filter(F.col("lot") * F.col("size") < F.col("quota") + 50)
        .distinct()
        .withColumn(
            "number", F.row_number().over(Window.partitionBy("language").orderBy("lot"))
        )
        .filter(F.col("number") <= F.col("quota"))
        .select("language", "text", "lot", partition.alias("part"))
    )


def _fit_inverse_temperature(distances: np.ndarray, labels: np.ndarray) -> float:
    """Return the lowest candidate inverse temperature whose mean log loss is within 0.05 of the best."""
    candidates = MIN_INVERSE_TEMPERATURE * 1.25 ** np.arange(25)
    true_distances = distances[np.arange(len(labels)), labels]
    losses = [
        (beta * true_distances + np.logaddexp.reduce(-beta * distances, axis=1)).sum()
        for beta in candidates
    ]
    return float(candidates[np.argmax(losses <= min(losses) + 0.05 * len(labels))])


def fit_language_model(
    labelled_df: DataFrame,
    *,
    max_per_language: int = 4_000,
    max_examples: int = 200_000,
) -> LanguageModel:
    """Train on the `text` and `lang` columns of a hash-based sample of at most `max_examples` distinct texts.

    Each language is capped at `max_per_language` examples, and the largest are downsampled further to fit the total.
    Every `lang` value is therefore represented, unless there are more than `max_examples` of them, in which case the
    most frequent get one example each. Rows with a null language or no letters are ignored, as are other columns.
    A model with one language always predicts it; a model with none marks every text as undetermined.
    """
    valid_df = (
        labelled_df.select(
            "lang", to_valid_utf8().alias("text"), lot("lang", "text").alias("lot")
        )
        .filter(F.isnotnull("lang"))
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    counts_df = valid_df.groupBy("lang").agg(
        F.approx_count_distinct("lot").alias("size"), F.count("*").alias("rows")
    )
    sizes = (
        counts_df.orderBy(F.desc("size"), "lang")
        .limit(max_examples)
        .toArrow()
        .sort_by("lang")
    )
    languages = tuple(sizes["lang"].to_pylist())
    codewords = build_codewords(len(sizes))
    if len(languages) < 2:
        return LanguageModel(
            languages, np.zeros((NUM_FEATURES, 0), np.float32), codewords
        )

    quotas = _compute_sample_quotas(
        sizes["rows"].to_numpy(), max_per_language, max_examples
    )
    with storage.scratch_scope():
        sample_df = storage.materialize(_sample_by_language(valid_df, sizes, quotas))
        weights_df = (
            storage.repartition_if_small(sample_df.dropna(), "part")
            .groupBy("part")
            .applyInArrow(
                lambda examples: _train_partition(examples, codewords),
                "feature long, weights array<float>",
            )
        )
        weights = _average_vectors_by_row(
            weights_df, "feature", F.col("weights"), (NUM_FEATURES, codewords.shape[1])
        )

        def score_block(texts: pa.Array) -> pa.Array:
            return to_lists(
                _compute_margins(texts, weights).ravel(),
                lengths_to_bounds(np.full(len(texts), codewords.shape[1])),
            )

        scored_df = sample_df.withColumn(
            "margins", map_blocks(F.col("text"), lambda: score_block, "array<float>")
        )
        mean_probs = _average_vectors_by_row(
            scored_df,
            "language",
            F.transform("margins", lambda x: 1 / (1 + F.exp(-x))),
            codewords.shape,
        )
        holdout = (
            scored_df.filter(F.isnull("part"))
            .select("lot", "language", "margins")
            .toArrow()
            .sort_by("lot")
        )

    # Floor reliability at chance level. Otherwise a spurious label on a few texts of another language would ignore
    # exactly the positions that distinguish the two, and be equally close to all texts of that language.
    reliability = np.maximum(np.where(codewords > 0, mean_probs, 1 - mean_probs), 0.5)
    holdout = holdout[: MAX_DISTANCE_CELLS // len(languages)]
    margins = (
        pc.list_flatten(holdout["margins"]).to_numpy().reshape(-1, codewords.shape[1])
    )
    inverse_temperature = _fit_inverse_temperature(
        compute_loss_weighted_distances(margins, codewords, reliability),
        holdout["language"].to_numpy(),
    )
    return LanguageModel(languages, weights, reliability, inverse_temperature)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, min_lead: float = 0.5
) -> DataFrame:
    """Add `lang_pred`, its `score` in [0, 1], and `ambiguous` (true if it leads the runner-up by less than `min_lead`).

    Predictions use the full text and no other column. A text that is null or has no letters is labelled `und`, scores
    0 and is ambiguous. Ties are broken by language name. Duplicate rows get the same prediction, and empty input
    produces empty output. Each text is processed in a single task, which needs about 60 times its size in memory.
    """
    predict = partial(model.predict, min_lead=min_lead)
    return with_struct_fields(
        docs, map_blocks(to_valid_utf8(), lambda: predict, PREDICTION_TYPE)
    )
