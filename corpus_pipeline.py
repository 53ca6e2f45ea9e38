"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the dataset directory. The
language and toxicity classifiers are trained on the dataset's own documents and labels.

Every stage processes texts without truncation, drops extra columns, and returns empty output for
empty input. Nulls in ``lang``, ``source`` and ``n_chars`` pass through. The first two stages filter
rows independently. Later stages drop rows with a null id and deduplicate the rest by id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, length, octet_length, size, when

from probelake.llm.arrays import limit_arrow_batch_size
from probelake.llm.corpus import (
    COLUMNS,
    broadcast_if_small,
    deduplicate_by_id,
    read_corpus,
    read_documents,
    resolve_tokenizer_path,
)
from probelake.llm.language_id import identify_language, train_language_model
from probelake.llm.near_duplicates import similarity_classes
from probelake.llm.packing import (
    TOKENIZER,
    assign_chunks_to_sequences,
    tokenize_and_chunk,
)
from probelake.llm.repeated_spans import remove_repeated_spans
from probelake.llm.toxicity import toxicity_score, train_toxicity_model
from probelake.llm.workspace import workspace
from probelake.scratch import stage_as_parquet

DOCUMENT_COLUMNS = COLUMNS["documents"]


def _prepare_stage_input(docs: DataFrame) -> DataFrame:
    """Select the document columns and cap the session's Arrow batch size for small executors."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(*DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches no known language."""
    model = train_language_model(read_documents(spark, sf_dir))
    return _prepare_stage_input(docs).filter(
        ~identify_language("text", model)["rejected"]
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher. Null and empty texts are kept."""
    labels = read_corpus(spark, sf_dir, "labels")
    model = train_toxicity_model(read_documents(spark, sf_dir), labels)
    return _prepare_stage_input(docs).filter(toxicity_score("text", model) < 0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null, empty and whitespace-only texts count as duplicates of each other.
    """
    docs = deduplicate_by_id(_prepare_stage_input(docs))
    duplicates = similarity_classes(docs).filter("doc_id <> class_id")
    return docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of 200 bytes or more, and drop documents that become empty.

    Documents without repeated spans are unchanged, including those with null or empty text.
    """
    deduped = remove_repeated_spans(_prepare_stage_input(docs), whole_characters=True)
    is_unchanged = size("spans") == 0
    text = col("kept").cast("string")
    updated_columns = {
        "text": when(is_unchanged, col("text")).otherwise(text),
        "n_chars": when(is_unchanged, col("n_chars")).otherwise(length(text)),
    }
    # Filtering on the remaining text would compute it twice, in a second Python worker.
    first_span = get("spans", 0)
    should_keep = is_unchanged | (
        first_span["end"] - first_span["start"] < octet_length("text")
    )
    return (
        deduped.filter(should_keep)
        .withColumns(updated_columns)
        .select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2048-token sequence.

    A null or empty text produces only the end-of-text token.
    """
    return assign_chunks_to_sequences(
        tokenize_and_chunk(
            _prepare_stage_input(docs), resolve_tokenizer_path(TOKENIZER)
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "pipeline") as scratch:
        for _, stage in upstream_stages:
            docs = scratch.stage(stage(spark, docs, sf_dir))
        return stage_as_parquet(last_stage(spark, docs, sf_dir), last_name)
