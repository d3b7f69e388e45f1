"""Extract the main text of web pages by classifying blocks with a bidirectional LSTM.

Each leaf block is encoded as a vector of its tag path and hashed words, and the network reads a
page's blocks in both directions before labelling them (after Leonhardt et al., 2020). No manual
labels are needed: it trains on pages whose landmarks identify the article, and on synthetic pages.
"""

from collections.abc import Sequence
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, octet_length, xxhash64

from playmart.llm import arrays, lstm
from playmart.llm.blocks import map_blocks
from playmart.llm.html_blocks import (
    CONTENT_KINDS,
    CUES,
    MARK_BITS,
    PATH_BITS,
    PATH_MARKS,
    Block,
    join_block_text,
    extract_leaf_blocks,
)
from playmart.llm.html_layouts import SyntheticPageGenerator
from playmart.llm.texts import Texts, Words

WORD_BUCKETS = 32
SYNTHETIC_PAGE_COUNT = 2500
HIDDEN_UNITS = 24
TRAINING_STEPS = 700

LabelledPage = tuple[Sequence[Block], Sequence[bool]]


def _path_bits(blocks: Sequence[Block]) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's path bits and the cues anywhere on its path, by match type and kind."""
    paths = b"".join(block.path.to_bytes(16, "little") for block in blocks)
    bits = np.unpackbits(np.frombuffer(paths, np.uint8), bitorder="little").reshape(
        -1, 128
    )
    shape = len(bits), PATH_MARKS, MARK_BITS // len(CUES), len(CUES)
    return bits[:, :PATH_BITS], bits[:, : PATH_MARKS * MARK_BITS].reshape(shape).max(
        axis=1
    )


def build_block_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build one feature row per block: tag path, hashed term frequencies and structural features.

    Rows also flag which content landmarks contain the block and which occur only elsewhere on its page.
    """
    blocks = list(chain(*pages))
    sizes = np.array([len(page) for page in pages if page], int)
    path_bits, cues = _path_bits(blocks)
    block_landmarks = cues[:, :-1, : len(CONTENT_KINDS)].max(axis=1)
    page_landmarks = np.maximum.reduceat(
        block_landmarks, arrays.lengths_to_offsets(sizes)[:-1]
    ).repeat(sizes, axis=0)
    words = Words(
        Texts(pa.array([block.text for block in blocks], pa.large_string()), lower=True)
    )
    flat_indices = words.owners * WORD_BUCKETS + (words.hashes() % WORD_BUCKETS).astype(
        np.int64
    )
    term_counts = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    structural_features = [
        np.ones(len(blocks)),
        np.tanh(np.log1p(words.counts) / 4),
        np.tanh([block.depth / 10 for block in blocks]),
        [block.linked for block in blocks],
        [block.text.startswith("©") for block in blocks],
        [block.is_part for block in blocks],
    ]
    term_freqs = term_counts / (words.counts[:, None] + 4)
    return np.column_stack(
        [
            path_bits,
            block_landmarks,
            page_landmarks - block_landmarks,
            term_freqs,
            *structural_features,
        ]
    )


def infer_landmark_labels(blocks: Sequence[Block]) -> list[bool]:
    """Label each block as article or not from its markup. Return no labels if any is ambiguous."""
    cues = _path_bits(blocks)[1]
    in_article = cues[:, :-1, 0].any(axis=1)
    in_boilerplate = cues[:, :, len(CONTENT_KINDS) :].any((1, 2))
    return in_article.tolist() if (in_article != in_boilerplate).all() else []


def fit_labelled(pages: Sequence[LabelledPage], seed: int = 0) -> lstm.Weights:
    """Train a block classifier on pages whose blocks are labelled as article or not."""
    features = build_block_features([blocks for blocks, _ in pages])
    labels = np.array([label for _, labels in pages for label in labels], float)
    bounds = pairwise(arrays.lengths_to_offsets([len(blocks) for blocks, _ in pages]))
    sequences = [
        (features[start:end], labels[start:end]) for start, end in bounds if start < end
    ]
    return lstm.fit(sequences, HIDDEN_UNITS, TRAINING_STEPS, seed=seed)


def fit(
    pages: DataFrame,
    max_pages: int = 200,
    max_page_bytes: int = 256 << 10,
    seed: int = 0,
) -> lstm.Weights:
    """Train a block classifier on a sample of the ``html`` column of ``pages``.

    Uses at most ``max_pages`` pages of up to ``max_page_bytes`` each, sampled by hash, plus
    synthetic pages generated from their text. Synthetic pages alone suffice if the input is empty.
    """
    # Pre-filter so that every task does not send its own ``max_pages`` candidates.
    sample_key = F.abs(xxhash64("html") / 2.0**63)
    is_candidate = sample_key * pages.count() <= 2 * max_pages
    candidates = pages.select("html").filter(
        is_candidate & (octet_length("html") <= max_page_bytes)
    )
    sample = (
        candidates.distinct().orderBy(sample_key, "html").limit(max_pages).collect()
    )
    return fit_sample([row.html for row in sample], seed)


def fit_sample(pages: Sequence[str], seed: int = 0) -> lstm.Weights:
    """Train a block classifier on the ``pages`` with unambiguous landmarks plus synthetic pages."""
    parsed = [extract_leaf_blocks(page) for page in pages]
    labelled = [
        (blocks, labels)
        for blocks in parsed
        if any(labels := infer_landmark_labels(blocks))
    ]
    words = [word for block in chain(*parsed) for word in block.text.split()]
    generator = SyntheticPageGenerator(words, seed)
    return fit_labelled(
        labelled + [generator.draw() for _ in range(SYNTHETIC_PAGE_COUNT)], seed
    )


def extract_main_texts(pages: Sequence[str], model: lstm.Weights) -> list[str]:
    """Return the text of each page's predicted article blocks, separated by blank lines."""
    parsed = [extract_leaf_blocks(page) for page in pages]
    offsets = arrays.lengths_to_offsets([len(blocks) for blocks in parsed])
    is_article = lstm.predict_proba(model, build_block_features(parsed), offsets) >= 0.5
    return [
        join_block_text(compress(blocks, is_article[start:end]))
        for blocks, (start, end) in zip(parsed, pairwise(offsets))
    ]


def extract_text(pages: DataFrame, model: lstm.Weights) -> DataFrame:
    """Add the main ``text`` extracted from each page's full ``html``, and its length ``n_chars``.

    Character references are decoded and ASCII whitespace within a block collapses to one space.
    Null, empty and boilerplate-only pages yield empty text. Malformed markup is parsed leniently.
    Duplicate rows and other columns are preserved, and empty input returns no rows.
    """

    def extract(strings: pa.Array) -> list[list[str]]:
        return [extract_main_texts(Texts(strings).strings(), model)]

    extracted = map_blocks(pages, ["html"], extract, "text STRING")
    return extracted.withColumn("n_chars", length("text").cast("long"))
