"""Byte-level byte pair encoding (BPE) and decoding using a table of merge ranks.

Text is pre-tokenized into pieces with a regex, and ``pair_merging`` converts each piece to tokens.
Each distinct piece is merged only once per batch of texts. No shuffle is required.
"""

import base64
import os
from collections.abc import Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from riskframe.llm.pair_merging import PairMerger
from riskframe.llm.tasks import blocks, apply_text_udf, prepare_session
from riskframe.llm.words import list_array, sizes_to_offsets
from riskframe.sources import files

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex for the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_RANK_FILE_BYTES = 32 * 2**20
_BLOCK_BYTES = 4 * 2**20
_PIECES_TYPE = pa.list_(pa.string())


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a rank file containing one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(bytes.strip, rank_file.splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a rank for each of the 256 bytes."
        )
    return ranks


class Vocabulary:
    """BPE encoder and decoder built from a rank file."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = parse_ranks(rank_file)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._size = max(id_to_token) + 1
        self._tokens = pa.array(map(id_to_token.get, range(self._size)), pa.binary())
        self._merger = PairMerger(ranks)

    def ids_of_texts(
        self, texts: Sequence[bytes], pattern: str = SPLIT_PATTERN
    ) -> pa.Array:
        """Encode each text as a list of token IDs. Invalid UTF-8 is replaced with U+FFFD."""
        split = partial(regex.compile(pattern).findall, concurrent=False)

        def pretokenize(block: list[bytes]) -> pa.Array:
            return pa.array(
                [split(text.decode(errors="replace")) for text in block], _PIECES_TYPE
            )

        pieces_by_text = pa.concat_arrays(list(map(pretokenize, blocks(texts))))
        pieces = pieces_by_text.flatten().dictionary_encode()
        ids_by_piece = self._ids_of_pieces(pieces.dictionary.cast(pa.binary())).take(
            pieces.indices
        )
        return list_array(
            ids_by_piece.offsets.take(pieces_by_text.offsets), ids_by_piece.values
        )

    def _ids_of_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces. A piece in the vocabulary is one token, even if no merges produce it."""
        exact_match_ids = pc.index_in(pieces, self._tokens)
        single_token_lists = list_array(np.arange(len(pieces) + 1), exact_match_ids)
        return pc.if_else(
            exact_match_ids.is_valid(), single_token_lists, self._merger.merge(pieces)
        )

    def bytes_of(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes; null if the list is null or has an unknown ID."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= self._size)))
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(list_array(offsets, tokens), pa.scalar(b""))
        return pc.if_else(id_lists.is_valid(), joined, None)


@lru_cache(maxsize=1)
def _get_vocabulary(rank_file: bytes) -> Vocabulary:
    """Return the cached vocabulary, parsing the rank file once per Python worker."""
    return Vocabulary(rank_file)


def load_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Read and broadcast a rank file. Defaults to the 50k file in TOKENIZER_DIR."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a rank file, or set TOKENIZER_DIR.")
        base_dir = os.environ["TOKENIZER_DIR"]
        base_uri = (
            base_dir if "://" in base_dir else f"file://{os.path.abspath(base_dir)}"
        )
        path = f"{base_uri}/{DEFAULT_RANKS}"
    files.require_exists(spark, path, "the rank file")
    if files.size_in_bytes(spark, path) > _MAX_RANK_FILE_BYTES:
        raise ValueError(f"The rank file '{path}' is too large to broadcast.")
    return spark.sparkContext.broadcast(files.read_bytes(spark, path))


def encode(
    docs: DataFrame, ranks: Broadcast, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` for each text, without truncation. Null and empty texts have no tokens.

    No special tokens are used. Duplicate rows get the same IDs, and empty input gives empty output.
    """

    def encode_batch(texts: list[bytes]) -> pa.Array:
        return _get_vocabulary(ranks.value).ids_of_texts(texts, pattern)

    token_ids = apply_text_udf(
        docs.sparkSession, encode_batch, "array<int>", block_bytes=_BLOCK_BYTES
    )
    return docs.withColumn("token_ids", token_ids)


def decode(df: DataFrame, ranks: Broadcast) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, null for null or unknown IDs."""
    prepare_session(df.sparkSession)

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _get_vocabulary(ranks.value).bytes_of(id_lists)

    return df.withColumn("decoded", decode_batch("token_ids"))
