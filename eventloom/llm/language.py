"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1 bits. Each bit is predicted by a binary logistic
classifier over hashed byte n-grams. A text is assigned the language whose codeword has the lowest
loss against the predicted bits, with each bit weighted by its accuracy for that
language. See Dietterich and Bakiri, "Solving Multiclass Learning Problems via Error-Correcting
Output Codes" (1995), and Escalera et al., "Loss-Weighted Decoding for Error-Correcting Output
Coding" (2008).
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from eventloom.llm.sampling import sample_excerpt, stratified_sample
from eventloom.llm.texts import iter_text_blocks, text_bytes
from eventloom.llm.workers import batch_function

UNDETERMINED = "und"

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
)
_LETTER = regex.compile(r"\p{L}")
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

# Select the first two, three and four bytes of a little-endian word.
_NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_FEATURE_BITS = 18

# Training window sizes in bytes. Mixing sizes keeps scores calibrated for short texts too.
_WINDOW_SIZES = (4, 8, 16, 32, 64, 128)
_WINDOWS_PER_LANGUAGE = 64
_TRAINING_STEPS = 360
_WEIGHT_FIT_STEPS = 30
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. Uses 1 MB per bit: 7 MB for four languages, 100 MB for a thousand."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    ngram_weights: np.ndarray
    bit_weights: np.ndarray

    def margins(self, text: bytes) -> np.ndarray | None:
        """Return each bit's log-odds of being +1 for the full text, or None if it has no letters."""
        logit_sums = np.zeros(self.codewords.shape[1])
        total_weight = 0.0
        has_letter = False
        for block in iter_text_blocks(text):
            decoded = block.decode(errors="replace")
            has_letter = has_letter or bool(_LETTER.search(decoded))
            ngrams, counts = np.unique(
                _extract_ngram_features(decoded), return_counts=True
            )
            # Sublinear term frequency keeps a heavily repeated word from dominating the score.
            tf_weights = np.sqrt(counts, dtype=np.float32)
            logit_sums += tf_weights @ self.ngram_weights.take(ngrams, axis=0)
            total_weight += float(tf_weights.sum())
        if not has_letter:
            return None
        # Score a long text as its average window, so confidence stays low for mixed languages.
        return (
            logit_sums
            / total_weight
            * math.sqrt(min(total_weight, len(_NGRAM_MASKS) * max(_WINDOW_SIZES)))
        )

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Return each language's probability, using loss-weighted decoding of the margins."""
        losses = (self.bit_weights * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        # Two codewords differ in about half their bits, so twice the gap in loss is a log-odds.
        odds = np.exp(2 * (losses.min() - losses))
        return odds / odds.sum()


def fit_language_model(
    docs: DataFrame, sample_rows: int = 8_000, sample_bytes: int = 1_024, seed: int = 0
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of a sample balanced across languages.

    The sample has at most ``sample_rows`` rows of at most ``sample_bytes`` each. Rows with a null
    ``lang`` or no letters are ignored. If no rows remain, the model has no languages.
    """
    labelled_df = docs.select(
        "doc_id",
        col("lang").cast("string").alias("label"),
        sample_excerpt(sample_bytes).alias("text"),
    )
    sample_df, _ = stratified_sample(labelled_df, ["doc_id", "text"], sample_rows, seed)
    texts: dict[str, list[str]] = {}
    for language, text in sorted(sample_df.select("label", "text").collect()):
        if _LETTER.search(decoded := text.decode(errors="ignore")):
            texts.setdefault(language, []).append(decoded)
    return train({language: " ".join(parts) for language, parts in texts.items()}, seed)


def with_language(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``ambiguous``, based only on the full text.

    A text is ambiguous if the top two probabilities differ by less than ``min_score_gap``; ties go
    to the language that sorts first. A text that is null or has no letters is marked ``und`` and
    ambiguous with score 0, as is every text if the model has no languages. Rows are classified
    independently, without a shuffle, so duplicates get the same result and empty input stays empty.
    """

    def predict(text: bytes) -> tuple[str, float, bool]:
        if not model.languages or (margins := model.margins(text)) is None:
            return UNDETERMINED, 0.0, True
        probabilities = model.chances(margins)
        second_best, best = sorted([0.0, *probabilities.tolist()])[-2:]
        return (
            model.languages[probabilities.argmax()],
            best,
            best - second_best < min_score_gap,
        )

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array([predict(text.as_py()) for text in texts], _PREDICTION_TYPE)

    prediction = batch_function(docs.sparkSession, predict_batch, _PREDICTION_TYPE)(
        text_bytes()
    )
    fields = {field.name: col("lang_pred")[field.name] for field in _PREDICTION_TYPE}
    return docs.withColumn("lang_pred", prediction).withColumns(fields)


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Return the original rows that :func:`with_language` marks neither ``und`` nor ambiguous."""
    predictions_df = with_language(
        docs.select("text", struct("*").alias("row")), model, min_score_gap
    )
    return predictions_df.where("NOT ambiguous").select("row.*")


def train(texts: Mapping[str, str], seed: int = 0) -> LanguageModel:
    """Fit per-bit classifiers with AdaGrad on windows of each language's text; weight them by accuracy."""
    rng = np.random.default_rng(seed)
    languages = tuple(sorted(texts))
    codewords = choose_codewords(len(languages), rng)
    weights = np.zeros((1 << _FEATURE_BITS, codewords.shape[1]), np.float32)
    if len(languages) < 2:
        return LanguageModel(languages, codewords, weights, codewords)
    sequences = [_extract_ngram_features(texts[language]).T for language in languages]
    targets = codewords.repeat(_WINDOWS_PER_LANGUAGE, axis=0)

    def compute_signed_margins(windows: np.ndarray) -> np.ndarray:
        return (
            targets
            * weights.take(windows, axis=0).sum(axis=1)
            / math.sqrt(windows.shape[1])
        )

    squared_gradient_sums = np.full_like(weights, 0.01)
    for windows in _sample_windows(sequences, _TRAINING_STEPS, rng):
        residuals = (
            targets
            * np.exp(-np.logaddexp(0, compute_signed_margins(windows)))
            / math.sqrt(windows.shape[1])
        )
        feature_ids, inverse = np.unique(windows.ravel(), return_inverse=True)
        gradients = np.column_stack(
            [np.bincount(inverse, r.repeat(windows.shape[1])) for r in residuals.T]
        )
        squared_gradient_sums[feature_ids] += gradients**2
        weights[feature_ids] += (
            _LEARNING_RATE * gradients / np.sqrt(squared_gradient_sums[feature_ids])
        )

    correct = sum(
        compute_signed_margins(windows) > 0
        for windows in _sample_windows(sequences, _WEIGHT_FIT_STEPS, rng)
    )
    correct = 1 + correct.reshape(len(languages), _WINDOWS_PER_LANGUAGE, -1).sum(axis=1)
    return LanguageModel(
        languages, codewords, weights, correct / correct.sum(axis=1, keepdims=True)
    )


def choose_codewords(num_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Return one codeword per language: an exhaustive code if small, else the best of 100 random codes."""
    if num_languages < 2:
        return np.zeros((num_languages, 0))
    num_bits = math.ceil(10 * math.log2(num_languages))
    if 2 ** (num_languages - 1) - 1 <= num_bits:
        return np.array(
            [(1, *signs) for signs in product((-1, 1), repeat=num_languages - 1)][:-1]
        ).T
    codes = (rng.choice((-1.0, 1.0), (num_languages, num_bits)) for _ in range(100))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def _extract_ngram_features(text: str) -> np.ndarray:
    """Hash the n-grams of the lowercased words: one row per n-gram length, one column per byte."""
    normalized = b" ".join(
        text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split()
    )
    four_grams = np.ndarray(
        len(normalized) + 1, "<u4", b" " + normalized + b"   ", strides=1
    )
    return (four_grams & _NGRAM_MASKS) * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS


def _sample_windows(
    sequences: list[np.ndarray], steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield one feature batch per step, balanced across languages, with one window per row."""
    for step in range(steps):
        offsets = np.arange(_WINDOW_SIZES[step % len(_WINDOW_SIZES)])
        windows = []
        for sequence in sequences:
            starts = rng.integers(len(sequence), size=(_WINDOWS_PER_LANGUAGE, 1))
            windows.append(sequence[(starts + offsets) % len(sequence)])
        yield np.concatenate(windows).reshape(
            len(sequences) * _WINDOWS_PER_LANGUAGE, -1
        )
