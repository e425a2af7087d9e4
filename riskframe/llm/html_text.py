"""Extract the main text of web pages with a block-level sequence labeller.

A bidirectional LSTM reads a page's blocks as tag path and hashed word features, so each block is
classified in the context of the whole page. The model has a few thousand weights, is trained on a
bounded number of labelled pages, and runs inference in a single pass without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, length, xxhash64

from riskframe.llm.html_blocks import (
    CUES,
    WORD_CUES,
    TextBlock,
    extract_blocks,
    cues_to_mask,
)
from riskframe.llm.lstm import BidirectionalLstm
from riskframe.llm.optimiser import Adam
from riskframe.llm.page_layouts import LabelledPage, generate_synthetic_pages
from riskframe.llm.tasks import apply_text_udf
from riskframe.llm.words import ALPHANUMERIC, TokenizedTexts, sizes_to_offsets

_N_WORD_BUCKETS = 16
_N_INPUTS = len(CUES) + _N_WORD_BUCKETS + len(WORD_CUES) + 5
_BLOCK_BYTES = 2**20

_PAGES_PER_STEP = 32
_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 3e-5
_MAX_WORDS = 5_000
_MAX_WORD_LENGTH = 40

_CUE_WORDS = TokenizedTexts(
    [words.encode() for words in WORD_CUES.values()], ALPHANUMERIC
)
_CUE_WORD_HASHES = pd.Index(_CUE_WORDS.hashes)
_ARTICLE = cues_to_mask("article")
_BESIDE_ARTICLE = cues_to_mask("aside", "side", "comment", "advert")


def featurize_blocks(pages: Sequence[Sequence[TextBlock]]) -> np.ndarray:
    """Return a [block, feature] matrix for all blocks, concatenated in page order.

    The features are the tag path, hashed words, length, link density, number of closed ancestors,
    whether the page has article markup, and a bias term.
    """
    blocks = list(chain.from_iterable(pages))
    features = np.ones((len(blocks), _N_INPUTS), np.float32)
    if blocks:
        texts, paths, link_densities, n_closed = zip(*blocks)
        words = TokenizedTexts(
            [text.encode(errors="replace") for text in texts], ALPHANUMERIC
        )
        path_bits = np.array(paths)[:, None] >> np.arange(len(CUES)) & 1
        block_stats = (
            np.log1p(words.counts) / 3,
            link_densities,
            np.minimum(n_closed, 4) / 2,
        )
        has_article = np.repeat(
            list(map(_has_article_markup, pages)), list(map(len, pages))
        )
        features[:, :-1] = np.column_stack(
            [path_bits, *_featurize_words(words), *block_stats, has_article]
        )
    return features


def _featurize_words(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed term frequencies and scaled keyword counts in dedicated per-cue buckets."""

    def count_by_bucket(
        text_ids: np.ndarray, buckets: np.ndarray, n_buckets: int
    ) -> np.ndarray:
        counts = np.bincount(
            text_ids * n_buckets + buckets, minlength=len(words.counts) * n_buckets
        )
        return counts.reshape(-1, n_buckets)

    term_counts = count_by_bucket(
        words.owners, (words.hashes % _N_WORD_BUCKETS).view(np.int64), _N_WORD_BUCKETS
    )
    cue_indices = _CUE_WORD_HASHES.get_indexer(words.hashes)
    hits = np.flatnonzero(cue_indices >= 0)
    cue_counts = count_by_bucket(
        words.owners[hits], _CUE_WORDS.owners[cue_indices[hits]], len(WORD_CUES)
    )
    return term_counts / (words.counts[:, None] + 4), np.sqrt(np.minimum(cue_counts, 3))


def _has_article_markup(blocks: Sequence[TextBlock]) -> bool:
    return any(
        block.path & _ARTICLE and not block.path & _BESIDE_ARTICLE for block in blocks
    )


@dataclass(frozen=True)
class BlockLabeller:
    """Classifies blocks as main text or boilerplate, such as menus, adverts and comments."""

    network: BidirectionalLstm

    @classmethod
    def fit(cls, pages: Sequence[LabelledPage], n_steps: int = 400) -> "BlockLabeller":
        """Train on pages given as ``extract_blocks`` output with one boolean label per block."""
        examples = [
            (featurize_blocks([page]), np.array(page_labels))
            for page, page_labels in pages
            if page
        ]
        if not examples:
            raise ValueError("There is no labelled block to learn from.")
        # Batch pages of similar length, because the longest page determines the cost of a step.
        examples.sort(key=lambda example: len(example[1]))
        network = BidirectionalLstm(_N_INPUTS)
        optimiser = Adam(network.vector)
        rng = np.random.default_rng(0)
        batch_starts = np.resize(
            rng.permutation(range(0, len(examples), _PAGES_PER_STEP)), n_steps
        )
        for step, start in enumerate(batch_starts):
            inputs, labels = zip(*examples[start : start + _PAGES_PER_STEP])
            lengths = np.array([len(page_labels) for page_labels in labels])
            gradient = network.gradient(
                np.vstack(inputs), lengths, np.concatenate(labels)
            )
            gradient += _WEIGHT_DECAY * network.vector
            optimiser.step(gradient, _LEARNING_RATE * (1 - step / n_steps))
        return cls(network)

    @classmethod
    def for_corpus(
        cls, pages: DataFrame, n_synthetic: int = 1_500, max_pages: int = 200
    ) -> "BlockLabeller":
        """Train on ``n_synthetic`` generated pages, using words from about ``max_pages`` pages."""

        def extract_words(batch: list[bytes]) -> pa.Array:
            texts = (
                " ".join(block.text for block in _parse_page(page)) for page in batch
            )
            return pa.array([text.split() for text in texts], pa.list_(pa.string()))

        sample_modulus = pages.count() // max_pages + 1
        sample_df = pages.select("html").where(xxhash64("html") % sample_modulus == 0)
        tokenized_df = sample_df.select(
            apply_text_udf(pages.sparkSession, extract_words, "array<string>", "html")
        )
        words_df = tokenized_df.toDF("words").select(explode("words").alias("word"))
        vocab_df = words_df.where(length("word") <= _MAX_WORD_LENGTH).distinct()
        vocab_rows = (
            vocab_df.orderBy(xxhash64("word"), "word").limit(_MAX_WORDS).collect()
        )
        return cls.fit(
            generate_synthetic_pages([row.word for row in vocab_rows], n_synthetic)
        )

    def label(self, pages: Sequence[Sequence[TextBlock]]) -> list[np.ndarray]:
        """Return a boolean mask of the main text blocks for each page."""
        lengths = np.array([len(blocks) for blocks in pages])
        logits = self.network.logits(featurize_blocks(pages), lengths)
        return np.split(logits > 0, sizes_to_offsets(lengths)[1:-1])

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the main blocks of the full ``html``, space-joined in order.

        Null, empty and textless pages give an empty string. Malformed HTML is parsed on a
        best-effort basis. Duplicate rows get the same text, and empty input gives an empty result.
        """

        def extract_main_texts(batch: list[bytes]) -> pa.Array:
            parsed = [_parse_page(page) for page in batch]
            main_blocks = map(compress, parsed, self.label(parsed))
            return pa.array(
                [" ".join(block.text for block in blocks) for blocks in main_blocks],
                pa.string(),
            )

        texts = apply_text_udf(
            pages.sparkSession, extract_main_texts, "string", "html", _BLOCK_BYTES
        )
        return pages.withColumn("text", texts)


def _parse_page(page: bytes) -> list[TextBlock]:
    return extract_blocks(page.decode(errors="replace"))
