"""Jobs that run the corpus operators on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding), each stored as ``<name>.parquet``. When an operator produces texts or tokens, its job
reports their sizes and digests, so two runs can be compared without storing the full output.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdbook.llm import html_extraction, neighbours, toxicity
from holdbook.llm.byte_pairs import RankedVocabulary, decode_token_ids, with_token_ids
from holdbook.llm.chat import format_turns, parse_turns, unescape
from holdbook.llm.decontamination import with_benchmark_hits
from holdbook.llm.divergence import source_divergence
from holdbook.llm.frames import text_bytes
from holdbook.llm.infilling import fill_in_middle, restore_text
from holdbook.llm.packing import pack_documents
from holdbook.llm.repeats import remove_repeats
from holdbook.llm.sharding import assign_shards
from holdbook.llm.simhash import find_near_duplicate_groups
from holdbook.llm.token_counts import with_token_counts
from holdbook.llm.tokenizing import Vocabulary
from holdbook.session import materialize
from holdbook.sources.landing import repartition_small_input

CONTEXT_TOKENS = 2048
COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _byte_count() -> Column:
    return F.length(text_bytes()).cast("bigint")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on weak labels from the markup."""
    pages_df = read_table(spark, data_dir, "pages")
    model = html_extraction.train_extractor(
        html_extraction.build_weakly_labelled_pages(pages_df)
    )
    extracted_df = html_extraction.with_main_text(
        repartition_small_input(pages_df), model
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return with_benchmark_hits(
        _read_documents(spark, data_dir), benchmark_df
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remainder."""
    docs_df = read_table(spark, data_dir, "documents")
    deduplicated_df = remove_repeats(
        docs_df.select("doc_id", "text", _byte_count().alias("n_bytes"))
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length(text_bytes("kept"))).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2(text_bytes("kept"), 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs_df = _read_documents(spark, data_dir).withColumn("n_bytes", _byte_count())
    counts_df = with_token_counts(
        docs_df, Vocabulary.load(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return counts_df.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def conversation_digests(turns_df: DataFrame) -> DataFrame:
    """Format conversations, then parse the output back and digest its turns and loss spans."""

    @F.arrow_udf(
        "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string"
    )
    def compute_digests(texts: pa.Array, loss_masks: pa.Array) -> pa.Array:
        rows = []
        for text, spans in (
            (text.as_py(), mask.as_py()) for text, mask in zip(texts, loss_masks)
        ):
            turns = [f"{role}\n{content}\n" for role, content in parse_turns(text)]
            loss_text = "".join(
                unescape(text[span["start"] : span["end"]]) for span in spans
            )
            rows.append(
                {
                    "n_turns": len(turns),
                    "turns_sha256": sha256("".join(turns).encode()).hexdigest(),
                    "loss_chars": len(loss_text),
                    "loss_sha256": sha256(loss_text.encode()).hexdigest(),
                }
            )
        return pa.array(rows)

    formatted_df = format_turns(turns_df)
    return formatted_df.withColumn(
        "read", compute_digests("text", "loss_spans")
    ).selectExpr(
        "tree_id AS conv_id", "read.*", "bigint(length(text)) AS formatted_chars"
    )


def pack_for_training(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into context-length sequences, with a checksum of each piece's token ids."""
    vocabulary = Vocabulary.load(PACKING_TOKENIZER, tokenizer_dir)
    pieces_df = pack_documents(docs_df, vocabulary, END_OF_DOCUMENT_ID, CONTEXT_TOKENS)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_for_training(_read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``labels``, holding out a fifth of the documents for evaluation."""
    labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train_toxicity(read_table(spark, data_dir, "documents"), labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    score = toxicity.toxicity_score(toxicity_model(spark, data_dir))
    scored_df = _read_documents(spark, data_dir).select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of embeddings whose id is a multiple of ``query_every``."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter(F.col("vec_id") % query_every == 0)
    return neighbours.search(neighbours.build_index(vectors_df), queries_df, k)


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign documents to shards of near-equal byte size, by length, language and source.

    Duplicate texts are co-located, unless their total size exceeds both 1% of a shard and the
    longest text. The partitioning tree is fitted to a fixed shard count and cannot predict the
    assignment after adding a shard, so ``grown_shard`` is null.
    """
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (_byte_count() + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.xxhash64(text_bytes()).alias("text_hash"),
    )
    sharded_df = assign_shards(
        materialize(metadata_df).withColumn("magnitude", F.log("size")),
        weight=F.col("size"),
        dimensions=["magnitude", "lang", "source"],
        group=F.col("text_hash"),
        shards=shards,
    )
    shard_exprs = ("'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard")
    return sharded_df.selectExpr("doc_id", "size", "text_crc32", *shard_exprs)


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's FIM split, with digests of the transformed and restored texts."""
    return fill_in_middle(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("training_text", 256).alias("output_sha256"),
        F.sha2(restore_text(), 256).alias("restored_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with digests of the ids and decoded text."""
    vocabulary = RankedVocabulary.load(ENCODING_RANKS, tokenizer_dir)
    return with_token_ids(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_token_ids(vocabulary), 256).alias("decoded_sha256"),
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise source divergence per language and each source's ten characteristic terms."""
    docs_df = read_table(spark, data_dir, "documents").select("lang", "source", "text")
    return source_divergence(repartition_small_input(docs_df))
