"""Extract the main text of web pages with a conditional random field over DOM leaf blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdbook.llm.crf import Crf, fit_crf
from holdbook.llm.dom_blocks import NUM_LINK_TYPES, block_features, parse_leaf_blocks
from holdbook.llm.frames import bounded_sample
from holdbook.llm.page_labels import SyntheticLayout, extract_declared_text
from holdbook.session import materialize

_PARAGRAPHS_PER_LAYOUT = 12
_BLOCKS_PER_CHAIN = 96
_CHAIN_SCHEMA = pa.schema(
    {
        "chain_id": pa.string(),
        "features": pa.list_(pa.list_(pa.string())),
        "links": pa.list_(pa.int32()),
        "labels": pa.list_(pa.bool_()),
    }
)


def generate_examples(html: str, layouts: int) -> Iterator[tuple[str, str]]:
    """Yield ``(html, text)`` for the page, if it marks up its article, and synthetic layouts."""
    blocks = parse_leaf_blocks(html)
    rng = Random(html)
    declared_text = extract_declared_text(blocks)
    if declared_text:
        yield html, "\n".join(declared_text)
    paragraphs = declared_text or [
        block.text for block in blocks if block.link_share < 0.5
    ]
    for _ in range(layouts if paragraphs else 0):
        num_paragraphs = rng.randint(1, _PARAGRAPHS_PER_LAYOUT)
        layout = SyntheticLayout(
            rng.sample(paragraphs, min(num_paragraphs, len(paragraphs))), rng
        )
        yield layout.html, "\n".join(layout.main)


def build_weakly_labelled_pages(
    pages_df: DataFrame, max_pages: int = 150, layouts: int = 750
) -> DataFrame:
    """Build training pages (``html``, ``text``) from an unlabelled corpus.

    Samples at most ``max_pages`` pages of any size. Returns those that mark up their article,
    plus about ``layouts`` synthetic pages; see :mod:`~holdbook.llm.page_labels`.
    """
    non_empty_df = pages_df.where("html <> ''").select("html")
    sample_df = materialize(bounded_sample(non_empty_df, "html", max_pages).distinct())
    layouts_per_page = layouts // max(sample_df.count(), 1)

    def label_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch["html"].to_pylist()):
            if examples := list(generate_examples(page, layouts_per_page)):
                yield pa.record_batch(list(map(list, zip(*examples))), ["html", "text"])

    utf8_df = sample_df.select(F.make_valid_utf8("html").alias("html"))
    return materialize(utf8_df.mapInArrow(label_pages, "html string, text string"))


def _build_labelled_chains(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each page's blocks into short chains, labelling lines of ``text`` as main text."""
    for page_hash, html, text in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        blocks = parse_leaf_blocks(html.as_py())
        main_lines = {
            " ".join(line.split()) for line in (text.as_py() or "").split("\n")
        }
        steps = [
            (*features, block.text in main_lines)
            for features, block in zip(block_features(blocks), blocks)
        ]
        for start in range(0, len(steps), _BLOCKS_PER_CHAIN):
            chain = (
                f"{page_hash}:{start}",
                *map(list, zip(*steps[start : start + _BLOCKS_PER_CHAIN])),
            )
            yield pa.record_batch([[column] for column in chain], schema=_CHAIN_SCHEMA)


def train_extractor(
    labelled_df: DataFrame, max_pages: int = 1_000, max_blocks: int = 96_000
) -> Crf:
    """Train a CRF on pages with ``html`` and its main ``text``, given as one block per line.

    At most ``max_pages`` pages of any size are sampled and parsed on the executors. Training uses
    at most ``max_blocks`` of their blocks, in chains sampled from anywhere on a page. A null text
    means the page has no main text. Empty input gives a model that never extracts any text.
    """
    utf8_columns = (F.make_valid_utf8(name).alias(name) for name in ("html", "text"))
    pages_df = bounded_sample(
        labelled_df.select(F.xxhash64("html"), *utf8_columns), "html", max_pages
    )
    chains_df = materialize(
        pages_df.mapInArrow(_build_labelled_chains, from_arrow_schema(_CHAIN_SCHEMA))
    )
    rows = bounded_sample(
        chains_df, "chain_id", max(max_blocks // _BLOCKS_PER_CHAIN, 1)
    ).collect()
    return fit_crf(
        [(list(zip(row.features, row.links)), row.labels) for row in rows],
        NUM_LINK_TYPES,
    )


def extract_main_text(model: Crf, html: str | None) -> str:
    blocks = parse_leaf_blocks(html)
    return "\n".join(
        block.text for block in compress(blocks, model.decode(block_features(blocks)))
    )


def with_main_text(pages_df: DataFrame, model: Crf) -> DataFrame:
    """Add a ``text`` column with the main blocks of each row's full ``html``, one per line.

    Character references are decoded, and whitespace within a block is collapsed to one space.
    Null or empty pages, and pages without main text, give the empty string. Malformed markup is
    tolerated, duplicate rows are preserved, and an existing ``text`` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(model, html.as_py()) for html in htmls), pa.string()
        )

    return pages_df.withColumn("text", extract_text(F.make_valid_utf8("html")))
