"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-versus-one linear support vector machines over the byte n-grams of the full
text. Each family's classifier is trained only on its own languages, so its weights concentrate on
the few n-grams that distinguish closely related languages.
"""

import logging
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.documents import sanitize_utf8, unpack_document
from barloom.llm.svm import Example, OneVersusOne

logger = logging.getLogger(__name__)

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "Germanic": "af da de en is nb nl nn no sv".split(),
    "Romance": "ca es fr gl it oc pt ro".split(),
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "Baltic": "lt lv".split(),
    "Finnic": "et fi".split(),
    "Turkic": "az kk ky tr uz".split(),
    "Indic": "bn gu hi mr ne pa ur".split(),
    "Malayic": "id ms".split(),
}

FEATURE_BITS = 12
_MAX_NGRAM_LENGTH = 3

# Snippet lengths in words. Each training document is augmented with one snippet of each length,
# so the classifiers also learn to handle short texts.
_SHORT_RUNS = (3, 10)

_NOT_LETTERS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
_TO_SPACES = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))


def features(text: str) -> Example:
    """Extract hashed byte n-grams of the lowercased words, as square roots of relative frequency."""
    normalized = b" ".join(
        [b"", *text.lower().encode().translate(_TO_SPACES).split(), b""]
    )
    data = np.frombuffer(normalized, np.uint8).astype(np.uint32)
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    ngrams = data
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        # Multiplicative hashing by 2**32 divided by the golden ratio.
        counts += np.bincount(
            ngrams * 0x9E3779B1 >> 32 - FEATURE_BITS, minlength=len(counts)
        )
        ngrams = ngrams[:-1] << 8 | data[length:]
    indices = np.flatnonzero(counts)
    return indices.astype(np.int16), np.sqrt(counts[indices] / counts.sum()).astype(
        np.float32
    )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier and one language classifier per family. Empty without training data."""

    between: OneVersusOne
    within: dict[str, OneVersusOne]

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and the probability that both stages are correct."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.within:
            examples = [features(text) for text in texts]
            families, scores = self.between.predict(examples)
            for family, classifier in self.within.items():
                indices = np.flatnonzero(families == family)
                languages[indices], probabilities = classifier.predict(
                    [examples[index] for index in indices]
                )
                scores[indices] *= probabilities
        return languages, scores


def fit_language_model(
    labelled_docs: DataFrame,
    max_rows: int = 4000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` of a stratified sample of at most ``max_rows`` distinct texts.

    Each language gets the same number of buckets. Rows are bucketed by text hash and the minimum
    hash in each bucket is sampled, so the model is independent of input order and partitioning.
    Rows with a null language or no letters are ignored, and duplicates count once.
    """
    valid_docs = labelled_docs.filter(F.col("lang").isNotNull() & _has_letter())
    valid_docs = valid_docs.select(
        "lang", sanitize_utf8(), F.xxhash64("text").alias("draw")
    )
    num_languages = labelled_docs.agg(F.count_distinct("lang")).first()[0]
    if num_languages > max_rows:
        raise ValueError(
            f"{num_languages} languages cannot be learned from {max_rows} rows"
        )
    bucket = F.pmod("draw", F.lit(max_rows // max(num_languages, 1)))
    sampled_keys = valid_docs.groupBy("lang", bucket).agg(F.min("draw").alias("draw"))
    sample = valid_docs.join(
        F.broadcast(sampled_keys), ["lang", "draw"], "semi"
    ).distinct()
    examples = sample.mapInArrow(
        _build_training_examples, "lang string, draw long, places binary, values binary"
    )
    table = examples.toArrow().sort_by([("draw", "ascending"), ("places", "ascending")])
    if not len(table):
        logger.warning(
            "No labelled text to learn from; every language will be %s", UNDETERMINED
        )

    family_by_lang = {
        lang: family for family, languages in families.items() for lang in languages
    }
    examples_by_family = defaultdict(lambda: defaultdict(list))
    for lang, indices, values in zip(*table.drop_columns("draw").to_pydict().values()):
        example = np.frombuffer(indices, np.int16), np.frombuffer(values, np.float32)
        examples_by_family[family_by_lang.get(lang, lang)][lang].append(example)
    pooled_examples = {
        family: sum(by_lang.values(), [])
        for family, by_lang in examples_by_family.items()
    }
    num_features = 1 << FEATURE_BITS
    classifiers = {
        family: OneVersusOne.fit(by_lang, num_features)
        for family, by_lang in examples_by_family.items()
    }
    return LanguageModel(OneVersusOne.fit(pooled_examples, num_features), classifiers)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, from 0 to 1, to every row. Only ``text`` is read.

    Text that is null or has no letters gets ``und`` and 0, as does all text if the model had no
    training data. Text is never truncated, and ties are broken by family and language name.
    Duplicate rows are preserved, empty input yields empty output, and existing columns with the
    output names are overwritten. No shuffle is required.
    """
    prediction = _predict_language(model)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with at least ``min_score``, and set their ``lang``."""
    # The generator blocks predicate pushdown, so the filter does not evaluate the UDF a second time.
    prediction = F.inline(F.array(_predict_language(model)))
    scored_docs = docs.select(F.struct("*").alias("document"), prediction)
    accepted_docs = scored_docs.filter(
        (F.col("lang") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    return unpack_document(accepted_docs, lang=F.col("lang"))


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    """Return a struct of the predicted ``lang`` and ``score`` for the ``text`` column."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict_batch(texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        non_null_indices = np.flatnonzero(
            texts.is_valid().to_numpy(zero_copy_only=False)
        )
        for start in range(0, len(non_null_indices), 512):
            indices = non_null_indices[start : start + 512]
            languages[indices], scores[indices] = model.predict(
                texts.take(indices).to_pylist()
            )
        fields = [pa.array(languages, pa.string()), scores]
        return pa.StructArray.from_arrays(fields, ["lang", "score"])

    return predict_batch(F.when(_has_letter(), sanitize_utf8()))


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield training examples for the full text and short snippets of each sampled document."""
    for batch in batches:
        rows = []
        for lang, text, text_hash in zip(
            *batch.select(["lang", "text", "draw"]).to_pydict().values()
        ):
            words = text.split()
            starts = [
                text_hash % max(len(words) - length + 1, 1) for length in _SHORT_RUNS
            ]
            snippets = [
                " ".join(words[start : start + length])
                for start, length in zip(starts, _SHORT_RUNS)
            ]
            for indices, values in map(features, [text, *snippets]):
                example = {"places": indices.tobytes(), "values": values.tobytes()}
                rows.append({"lang": lang, "draw": text_hash, **example})
        if rows:
            yield pa.RecordBatch.from_pylist(rows)
