"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from holdbook.llm import jobs
from holdbook.llm.packing import ID_DTYPE
from holdbook.llm.tokenizing import Vocabulary
from holdbook.sources.store import TableStore
from tests.llm.corpora import documents, generate_prose, table, with_conflicting_columns


def write_input_tables(spark, input_dir, doc_rows, label_rows, benchmark_rows):
    docs_df = documents(spark, doc_rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    tables = {
        "documents": with_conflicting_columns(
            docs_df, "kept", "row", "fingerprint", "n_hit", "wanted_doc_id"
        ),
        "labels": table(spark, label_rows, doc_id=pa.int64(), toxic=pa.int32()),
        "benchmark": table(spark, benchmark_rows, item_id=pa.int64(), text=pa.string()),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return tables["documents"].dtypes


def test_each_stage_filters_its_case_and_preserves_clean_documents(spark, tmp_path):
    rng = Random(11)
    clean = {n: generate_prose(rng, 300) for n in range(60)} | {
        60: None,
        None: generate_prose(rng, 50),
    }
    clean[61] = " ".join(map(str, range(100_000)))
    passage = clean[1][100:500]
    question = generate_prose(rng, 25)
    prefix = generate_prose(rng, 200) + "<"
    suffix = ">" + generate_prose(rng, 200)
    toxic = {
        n: f"{generate_prose(rng, 30)} nitwit. You nitwit!" for n in range(100, 120)
    }
    injected = {
        200: clean[2],
        201: clean[3].replace(" ", "  "),
        300: prefix + passage + suffix,
    }
    injected |= {301: passage, 400: f"{generate_prose(rng, 99)} {question}"}
    rows = [*clean.items(), (5, clean[5]), *toxic.items(), *injected.items()]
    labels = [(n, int(n in toxic)) for n in [*range(50), *range(100, 115)]]
    input_dtypes = write_input_tables(spark, tmp_path, rows, labels, [(1, question)])

    pieces_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    remaining_ids = {doc_id for doc_id, _ in rows}
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic, {200, 201}, {301}, {400}]
    ):
        stage_df = TableStore(spark, str(tmp_path / "stages")).published(name)
        remaining_ids -= set(dropped_ids)
        assert stage_df.dtypes == input_dtypes
        assert {row.doc_id for row in stage_df.collect()} == remaining_ids
        assert stage_df.filter(
            "NOT n_chars <=> length(text) OR kept <> 'mine'"
        ).isEmpty()

    token_ids = defaultdict(list)
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, ID_DTYPE).tolist()
    tokenizer = Tokenizer.from_buffer(Vocabulary.load(jobs.PACKING_TOKENIZER).content)
    texts = {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in token_ids.items()
    }
    assert texts == clean | {60: "", 300: prefix + suffix}

    files_before = set(tmp_path.rglob("*"))
    resumed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    assert (
        resumed_df.count() == pieces_df.count()
        and set(tmp_path.rglob("*")) == files_before
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
