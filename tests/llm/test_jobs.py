"""Test each corpus job's schema and output against Python references over full tables."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from holdbook.llm import jobs
from tests.llm import test_byte_pairs as byte_pairs
from tests.llm import test_decontamination as leaks
from tests.llm import test_repeats as repeats
from tests.llm import test_simhash as simhash
from tests.llm import test_tokens as tokens
from tests.llm.test_divergence import reference_audit
from tests.llm.test_html_extraction import reference_article_text
from tests.llm.test_infilling import reference_infilling


@pytest.fixture
def tables(data_root):
    """Return the path of the dataset with nulls and duplicates if present, else the standard one."""
    return data_root / "odd" if (data_root / "odd").exists() else data_root / "sf0.01"


@pytest.fixture
def run(spark, tables):
    def run_job(job, expected_schema: str) -> list[tuple]:
        result_df = job(spark, str(tables))
        assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
        return sorted(map(tuple, result_df.collect()))

    return run_job


@pytest.fixture
def read(tables):
    def read_rows(name: str, *columns: str) -> list[tuple]:
        table = pq.read_table(tables / f"{name}.parquet").sort_by(columns[0])
        return list(zip(*(table[column].to_pylist() for column in columns)))

    return read_rows


@pytest.fixture
def texts(read):
    return [
        (doc_id, text or "") for doc_id, text in read("documents", "doc_id", "text")
    ]


def sha256_hex(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def test_page_texts(run, read):
    actual = run(
        jobs.page_texts, "page_id bigint, url string, text string, n_chars bigint"
    )
    pages = read("pages", "page_id", "url", "html")
    articles = ((*key, reference_article_text(html)) for *key, html in pages)
    assert actual == [(*row, len(row[2])) for row in articles]


def test_near_duplicates(run, texts):
    fingerprints = {
        doc_id: simhash.reference_fingerprint(text) for doc_id, text in texts
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if simhash.distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    components = simhash.reference_connected_components(fingerprints, edges)
    actual = run(
        jobs.near_duplicates, "doc_id bigint, fingerprint string, component_id bigint"
    )
    assert actual == [
        (doc, f"{bits % 2**64:016x}", components[doc])
        for doc, bits in fingerprints.items()
    ]


def test_benchmark_overlap(run, read, texts):
    items = read("benchmark", "item_id", "text")
    hits = [(doc_id, *leaks.reference_hits(text, items)) for doc_id, text in texts]
    assert any(n_hit for _, _, n_hit, _ in hits)
    assert run(
        jobs.benchmark_overlap,
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "contaminated boolean",
    ) == [
        (doc, n_words, n_hit, len(ids), sha256_hex(",".join(ids)), n_hit > 0)
        for doc, n_words, n_hit, ids in hits
    ]


def test_repeated_passages(run, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts}
    assert run(
        jobs.repeated_passages,
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    ) == [
        (
            doc,
            sizes[doc],
            sizes[doc] - len(deduplicated),
            len(spans),
            sha256_hex(deduplicated),
        )
        for doc, spans, deduplicated in repeats.reference_repeat_removal(texts, 50)
    ]


def test_token_counts(run, texts):
    encode = tokens.encoders(tokens.WORDS)[1]
    counts = [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts]
    assert run(
        jobs.token_counts,
        "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    ) == [(*row, row[2] > 2048) for row in counts]


def test_conversation_digests(run, read):
    chats = defaultdict(list)
    for conv_id, turn, role, text in read(
        "conversations", "conv_id", "turn", "role", "text"
    ):
        chats[conv_id].append(
            (np.inf if turn is None else turn, role or "", text or "")
        )
    expected = []
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    actual = run(
        lambda *job_args: jobs.conversation_digests(
            jobs.read_table(*job_args, "conversations")
        ),
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint",
    )
    assert [row[:5] for row in actual] == expected


def test_packed_pieces(run, texts):
    encode = tokens.encoders(tokens.BYTES)[1]
    token_ids = {doc_id: np.array([*encode(text), 1], "<u4") for doc_id, text in texts}
    pieces = run(
        jobs.packed_pieces,
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint",
    )
    packed_counts, position = Counter(), 0
    for doc, start, length, crc, total, sequence, offset in sorted(
        pieces, key=lambda p: p[5:]
    ):
        assert (start, total) == (packed_counts[doc], len(token_ids[doc]))
        assert (sequence, offset) == divmod(position, 2048)
        assert (
            crc == zlib.crc32(token_ids[doc][start : start + length])
            and offset + length <= 2048
        )
        packed_counts[doc], position = start + length, position + length
    assert packed_counts == {doc: len(ids) for doc, ids in token_ids.items()}


def test_toxicity_scores(run, texts):
    schema = "doc_id bigint, held_out boolean, score double, predicted int"
    actual = run(jobs.toxicity_scores, schema)
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id, _ in texts
    ]
    assert [row[:2] for row in actual] == expected_split
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in actual
    )


def test_nearest_neighbours(run, read):
    vectors = {
        n: np.array(v) for n, v in read("embeddings", "vec_id", "embedding") if v
    }
    actual = run(
        jobs.nearest_neighbours,
        "query_id bigint, rank int, vec_id bigint, score double",
    )
    ground_truth = {
        (query, neighbour)
        for query in vectors
        if query % 20 == 0
        for neighbour in sorted(
            {*vectors} - {query}, key=lambda n: -vectors[n] @ vectors[query]
        )[:20]
    }
    assert len(actual) == len(ground_truth)
    assert all(
        abs(score - vectors[q] @ vectors[n]) < 1e-12 for q, _, n, score in actual
    )
    assert len(
        ground_truth & {(query, neighbour) for query, _, neighbour, _ in actual}
    ) >= 0.9 * len(ground_truth)


def test_document_shards(run, texts):
    actual = run(
        jobs.document_shards,
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int",
    )
    assert [row[:4] for row in actual] == [
        (doc, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes")
        for doc, text in texts
    ]
    target_size = sum(row[1] for row in actual) / 40
    max_doc_size = max(row[1] for row in actual)
    for shard in range(40):
        rows = [row for row in actual if row[4] == shard]
        assert sorted(row[5] for row in rows) == list(range(len(rows)))
        assert abs(sum(row[1] for row in rows) - target_size) <= max_doc_size


def test_infilling_texts(run, texts):
    reference_rows = (
        (doc, *reference_infilling(doc, text), text) for doc, text in texts
    )
    assert run(
        jobs.infilling_texts,
        "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
        "output_sha256 string, restored_sha256 string",
    ) == [
        (*row, sha256_hex(output), sha256_hex(text))
        for *row, output, text in reference_rows
    ]


def test_token_round_trip(run, texts):
    encoded = (
        (doc, byte_pairs.library().encode_ordinary(text), text) for doc, text in texts
    )
    assert run(
        jobs.token_round_trip,
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    ) == [
        (doc, len(ids), sha256_hex(np.array(ids, "<u4")), sha256_hex(text))
        for doc, ids, text in encoded
    ]


def test_source_audit(run, read):
    assert run(
        jobs.source_audit,
        "lang string, source string, part string, item string, value bigint, rank int",
    ) == reference_audit(read("documents", "lang", "source", "text"))
