"""Pipeline from raw documents to packed training sequences, built on :mod:`holdbook.llm`.

Each stage takes the session, the previous stage's output, and the data directory. All stages
process texts of any length without truncation and return an empty DataFrame for empty input. All
but the last preserve every input column. Each documents how it handles nulls and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdbook.llm import jobs
from holdbook.llm.decontamination import drop_contaminated
from holdbook.llm.repeats import decode_remaining_text, remove_repeats
from holdbook.llm.simhash import drop_near_duplicates
from holdbook.llm.toxicity import drop_toxic
from holdbook.schemas import Table
from holdbook.session import new_scratch_path
from holdbook.sources.landing import repartition_small_input
from holdbook.sources.store import TableStore


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(repartition_small_input(docs), jobs.toxicity_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first of each near-duplicate group.

    Null and empty texts have no words and form a single group. Duplicate rows collapse to one.
    """
    return drop_near_duplicates(
        repartition_small_input(docs), shingle_words=4, max_distance=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents and update ``n_chars``.

    A document is dropped if only whitespace remains. Documents with nothing removed, including
    null and empty texts, are unchanged. Duplicate rows are not deduplicated against each other.
    """
    metadata = F.struct("*").withField("text", F.lit(None).cast("string"))
    deduped_df = decode_remaining_text(
        remove_repeats(docs.select("doc_id", "text", metadata.alias("row")))
    )
    is_unchanged = F.size("removed_spans") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


def filter_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain any n-gram from the benchmark in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each segment's token ids and position.

    A null or empty text yields only the end-of-text token. Duplicate rows are each packed.
    """
    return jobs.pack_for_training(repartition_small_input(docs))


STAGES = [
    ("toxicity", filter_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", filter_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Each stage is checkpointed as a Parquet table in ``output_dir``, which defaults to a scratch
    directory on shared storage. Losing an executor therefore recomputes at most the current
    stage, and a rerun with the same ``output_dir`` skips completed stages.
    """
    store = TableStore(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not store.has_written(Table(name, {})):
            store.publish(name, stage(spark, docs, sf_dir))
        docs = store.published(name)
    return docs
