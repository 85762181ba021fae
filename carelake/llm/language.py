"""Compression-based language identification using one Zstandard dictionary per language."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from carelake.llm.corpus import unique_column_name
from carelake.llm.workers import ship_library

UNDETERMINED = "und"
MAX_LANGUAGES = 500
PASSAGES_PER_TEXT = 6

# Compress in blocks of this size, since a long text soon matches itself more than the dictionary.
BLOCK_BYTES = 1024

# Zstandard stores very short inputs uncompressed, ignoring the dictionary. Padding prevents that.
PADDING = bytes(32)

NON_LETTER_TO_SPACE_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)

# Tuned for short matches, which carry the language signal. Header overhead would dilute the score.
COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "window_log": 18,
    "hash_log": 17,
    "chain_log": 16,
    "search_log": 3,
    "min_match": 4,
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": False,
}


def train_dictionaries(
    docs: DataFrame, passages: int = 400, passage_length: int = 320
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` from a bounded sample of its texts.

    Samples at most ``passages`` passages of ``passage_length`` characters per language. Evenly
    spaced passages from each text are hashed into buckets, and each bucket keeps the passage with
    the smallest hash. This is deterministic, deduplicates passages and avoids skew from frequent
    languages. Rows with a null language or no letters are ignored. To bound the model size, raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    text_length = length("text")
    stride = greatest(ceil(text_length / PASSAGES_PER_TEXT), lit(passage_length)).cast(
        "int"
    )
    sampled_rows = (
        docs.filter(isnotnull("lang") & _has_letter(col("text")))
        .select(
            "lang",
            "text",
            explode(sequence(lit(1), text_length, stride)).alias("start"),
        )
        .select("lang", substr("text", "start", lit(passage_length)).alias("passage"))
        .groupBy(col("lang").cast("string"), pmod(F.hash("passage"), lit(passages)))
        .agg(F.min(struct(xxhash64("passage"), "passage")).passage)
        .take(MAX_LANGUAGES * passages + 1)
    )
    passages_by_lang: dict[str, list[str]] = {}
    for lang, _, passage in sorted(sampled_rows):
        passages_by_lang.setdefault(lang, []).append(passage)
    if len(passages_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"The lang column holds more than {MAX_LANGUAGES} languages.")
    return {
        lang: _normalize_text(" ".join(texts).encode())
        for lang, texts in passages_by_lang.items()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` columns, computed from ``text`` only.

    Predicts the language whose dictionary compresses the full text best, breaking ties by language
    name. The score is the margin over the runner-up as a fraction of its compressed size, where a
    no-dictionary baseline can also be the runner-up. Scores below ``min_margin`` are not accepted.
    Texts that are null or have no letters get ``und`` with score 0, as do all texts when
    ``dictionaries`` is empty.
    """
    languages = sorted(dictionaries)
    if not languages:
        default_columns = {
            "lang_pred": lit(UNDETERMINED),
            "score": lit(0.0),
            "accepted": lit(False),
        }
        return docs.withColumns(default_columns)

    ship_library(docs.sparkSession)
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(
        [dictionaries[lang] for lang in languages]
    )

    @arrow_udf("struct<language: int, margin: double>")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _predict_language_batches(batches, dictionaries_bc.value)

    prediction_col = unique_column_name(docs, "fit")
    text = col("text")
    # Mark the UDF nondeterministic so a filter on its output does not make Spark evaluate it twice.
    prediction_expr = predict_language.asNondeterministic()(
        when(_has_letter(text), text.cast("binary"))
    )
    prediction = col(prediction_col)
    output_columns = {
        "lang_pred": coalesce(
            get(lit(languages), prediction.language), lit(UNDETERMINED)
        ),
        "score": coalesce(prediction.margin, lit(0.0)),
        "accepted": coalesce(prediction.margin >= min_margin, lit(False)),
    }
    return (
        docs.withColumn(prediction_col, prediction_expr)
        .withColumns(output_columns)
        .drop(prediction_col)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the text and collapse runs of ASCII non-letters into single spaces.

    Case, digits and punctuation carry no language signal.
    """
    lowered = text.decode(errors="replace").lower().encode()
    return b" ".join([b"", *lowered.translate(NON_LETTER_TO_SPACE_TABLE).split(), b""])


def _predict_language_batches(
    batches: Iterator[pa.Array], dictionaries: Sequence[bytes]
) -> Iterator[pa.Array]:
    compressors = [_build_compressor(content) for content in (*dictionaries, b"")]

    def predict(raw_text: bytes) -> tuple[int, float]:
        text = _normalize_text(raw_text) + PADDING
        blocks = [
            text[start : start + BLOCK_BYTES]
            for start in range(0, len(text), BLOCK_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, blocks)))
            for compressor in compressors
        ]
        best_index = sizes.index(min(sizes[:-1]))
        best_size = sizes.pop(best_index)
        return best_index, max(0.0, 1 - best_size / min(sizes))

    prediction_type = pa.struct([("language", pa.int32()), ("margin", pa.float64())])
    for texts in batches:
        yield pa.array(
            [predict(text.as_py()) if text.is_valid else None for text in texts],
            prediction_type,
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**COMPRESSION_PARAMS)
    dictionary = None
    if content:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
