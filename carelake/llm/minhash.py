"""Word shingling and b-bit MinHash signatures (Li and König)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from carelake.llm.corpus import ROW_KEY
from carelake.llm.workers import lengths_to_offsets, ship_library, split_batches

SIGNATURE_FIELDS = (
    "n_shingles bigint, fingerprint binary, bits array<bigint>, bands array<bigint>"
)

# Number of shingles hashed at a time, chosen so the hash matrix fits in the CPU cache.
SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Shingling, b-bit MinHash and LSH banding parameters, and the operations that use them.

    A signature keeps the lowest ``bits`` bits of each of ``permutations`` min-hashes (a multiple of
    64). LSH band keys use the first ``bands * rows_per_band`` min-hashes at full width. With the
    defaults, two sets with Jaccard similarity 0.75 share no band with probability about 1e-6.
    """

    shingle_words: int = 5
    permutations: int = 256
    bits: int = 2
    bands: int = 36
    rows_per_band: int = 4

    def __post_init__(self) -> None:
        if (
            self.permutations % 64
            or self.bands * self.rows_per_band > self.permutations
        ):
            raise ValueError(
                "The permutations must be a multiple of 64 and cover all bands."
            )

    def sign(self, texts: DataFrame) -> DataFrame:
        """Compute the shingle count, fingerprint, packed signature and band keys of each row."""
        ship_library(texts.sparkSession)
        key_type = texts.schema[ROW_KEY].dataType.simpleString()
        return texts.mapInArrow(self._sign, f"{ROW_KEY} {key_type}, {SIGNATURE_FIELDS}")

    def estimate(self, left_col: str, right_col: str) -> Column:
        """Estimate Jaccard similarity from two signatures, correcting for b-bit collisions."""
        num_words = self.permutations // 64
        mismatch_count_sql = " + ".join(
            "bit_count({})".format(
                " | ".join(
                    f"({left_col}[{i}] ^ {right_col}[{i}])"
                    for i in range(word_index, num_words * self.bits, num_words)
                )
            )
            for word_index in range(num_words)
        )
        return 1 - expr(mismatch_count_sql) / (self.permutations * (1 - 0.5**self.bits))

    def standard_error(self, similarity: float) -> float:
        """Return the standard error of ``estimate`` at the given true similarity."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * similarity
        return (match_prob * (1 - match_prob) / self.permutations) ** 0.5 / (
            1 - collision_prob
        )

    def overlaps(self, pairs: DataFrame) -> DataFrame:
        """Replace ``text`` and ``other_text`` with ``shared`` and ``union`` shingle counts."""
        passthrough_ddl = pairs.drop("text", "other_text").schema.toDDL()
        return pairs.mapInArrow(
            self._overlaps, f"{passthrough_ddl}, shared bigint, `union` bigint"
        )

    def shingled(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with a ``shingles`` array holding its full shingle set."""
        passthrough_ddl = texts.drop("text").schema.toDDL()
        return texts.mapInArrow(
            self._shingled, f"{passthrough_ddl}, shingles array<bigint>"
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, ignoring ASCII case."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(tokens.flatten(), "")
        words = (
            tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
        )
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
            words.indices.to_numpy()
        ]
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()

        width = self.shingle_words
        weights = _generate_odd_multipliers(self.shingle_words)
        padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
        window_hashes = _splitmix64(
            sum(padded[i : i + len(hashes)] * weights[i] for i in range(width))
        )
        sets = []
        for start, end in pairwise(
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))).tolist()
        ):
            if end - start >= width:
                sorted_hashes = np.sort(window_hashes[start : end - width + 1])
                sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
            elif end > start:
                sets.append(
                    _splitmix64(
                        (hashes[start:end] * weights[: end - start]).sum(keepdims=True)
                    )
                )
            else:
                sets.append(hashes[:0])
        return sets

    def _sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = _generate_odd_multipliers(self.permutations)
        multipliers = salts.astype(np.uint32)
        for batch in split_batches(batches, "text"):
            sets = self.shingle_sets(batch["text"])
            min_hashes = np.full((len(sets), self.permutations), 2**32 - 1, np.uint32)
            for row_min_hashes, shingles in zip(min_hashes, sets):
                # Multiplying by an odd number permutes the odd 32-bit integers.
                values = shingles.astype(np.uint32)[:, None] | 1
                for start in range(0, len(values), SHINGLE_BATCH_SIZE):
                    permuted = values[start : start + SHINGLE_BATCH_SIZE] * multipliers
                    np.minimum(row_min_hashes, permuted.min(axis=0), out=row_min_hashes)

            # Salt and rehash so that low-bit collisions are independent across permutations.
            rehashed = _splitmix64(min_hashes + salts)
            bit_planes = np.hstack(
                [(rehashed >> bit & 1).astype(bool) for bit in range(self.bits)]
            )
            band_hashes = rehashed[:, : self.bands * self.rows_per_band].reshape(
                len(sets), self.bands, -1
            )
            yield pa.record_batch(
                {
                    ROW_KEY: batch[ROW_KEY],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "fingerprint": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                    "bits": _matrix_to_list_array(
                        np.packbits(bit_planes, axis=1).view(np.int64)
                    ),
                    "bands": _matrix_to_list_array(
                        band_hashes.sum(axis=2).view(np.int64)
                    ),
                }
            )

    def _shingled(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = [
                shingles.view(np.int64) for shingles in self.shingle_sets(batch["text"])
            ]
            yield batch.drop_columns(["text"]).append_column("shingles", pa.array(sets))

    def _overlaps(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", "other_text"):
            texts = pa.concat_arrays(
                [batch["text"], batch["other_text"]]
            ).dictionary_encode()
            sets = self.shingle_sets(texts.dictionary)
            pairs = [
                (sets[a], sets[b]) for a, b in texts.indices.to_numpy().reshape(2, -1).T
            ]
            intersection_sizes = np.array(
                [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
            )
            union_sizes = (
                np.array([len(a) + len(b) for a, b in pairs]) - intersection_sizes
            )
            passthrough = batch.drop_columns(["text", "other_text"])
            column_names = [*passthrough.column_names, "shared", "union"]
            yield pa.record_batch(
                [*passthrough.columns, intersection_sizes, union_sizes], column_names
            )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _generate_odd_multipliers(count: int) -> np.ndarray:
    return _splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
