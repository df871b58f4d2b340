"""Predefined corpus jobs over a directory of Parquet tables: ``documents``, ``labels``, ``embeddings``, ``benchmark``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import toxicity
from halfstar.llm.embedding_dedup import find_embedding_groups
from halfstar.llm.hard_negatives import mine_hard_negatives, with_vectors
from halfstar.llm.language import LanguageModel
from halfstar.llm.lexical_search import LexicalIndex, StoredIndex
from halfstar.llm.mixing import mix_sources, word_count
from halfstar.llm.neighbours import nearest_neighbours
from halfstar.llm.online_packing import to_model_inputs, pack_online
from halfstar.llm.packing import (
    SEQUENCE_TOKENS,
    tokenize_into_pieces,
    pack_pieces,
    pack_sequences,
)
from halfstar.llm.sharding import assign_shards, write_shards
from halfstar.llm.simhash import find_simhash_groups
from halfstar.llm.token_counts import count_tokens
from halfstar.llm.token_files import write_token_files
from halfstar.llm.tokens import ID_TYPE, read_tokenizer
from halfstar.llm.workers import LARGE_ROW_PARQUET_OPTIONS
from halfstar.runtime import new_shared_path
from halfstar.sources.versions import input_digest

SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 64
QUERY_ID_STEP = 50
N_NEIGHBOURS = 5
N_MATCHES = 50
# Tokenizer files and their end-of-document token ids.
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 0
STREAM_END_ID = 2


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix matching the corpus word count, with source weights cycling through 5, 2 and 1."""
    mix = plan_mix(read_table(spark, data_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints (three-word shingles) are within Hamming distance 2."""
    groups = find_simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def compressed_token_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token shards, then read back each document's position and checksum."""
    documents = read_table(spark, data_dir, "documents")
    path = output_dir or new_shared_path(spark, "tokens")
    stored = write_token_files(
        documents, read_tokenizer(BYTE_TOKENIZER), BYTE_END_ID, path
    ).documents()
    return stored.selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {ID_TYPE.itemsize} n_tokens",
        "crc32(ids) ids_crc32",
    )


def sharded_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each document to one of 64 shards by id, and write the shards if ``output_dir`` is set."""
    sharded = assign_shards(
        read_table(spark, data_dir, "documents"), "doc_id", range(N_SHARDS)
    )
    if output_dir:
        write_shards(sharded, output_dir)
    return sharded


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    predictions = fit_language_model(documents).identify(documents, ["doc_id"])
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack the corpus into as few 2,048-token sequences as the packer can find; return each piece's position."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with cosine similarity of at least 0.95, and report the audited recall if available."""
    groups = find_embedding_groups(read_table(spark, data_dir, "embeddings"))
    return groups.rows.withColumn("audited_recall", F.lit(groups.recall).cast("double"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, excluding self-matches, for every id that is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.where(is_query()), embeddings, N_NEIGHBOURS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = fit_toxicity_model(documents, read_table(spark, data_dir, "labels")).score(
        documents, ["doc_id"]
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the sequence length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), read_tokenizer(WORD_TOKENIZER)
    )
    n_bytes = "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    return counts.selectExpr(
        "doc_id", n_bytes, "n_tokens", f"n_tokens > {SEQUENCE_TOKENS} AS over_limit"
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mine three hard negatives for each of an anchor's top five positives.

    Anchors are the ids that are multiples of 50. Triplets are written to ``output_dir`` if it is set.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    triplets = mine_hard_negatives(embeddings, is_query())
    if output_dir:
        with_vectors(triplets, embeddings).write.parquet(output_dir)
    return triplets


def benchmark_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top 50 documents per benchmark item by BM25. If ``output_dir`` is set, save the index for reuse."""
    queries = read_table(spark, data_dir, "benchmark").selectExpr(
        "item_id AS query_id", "text"
    )
    documents = read_table(spark, data_dir, "documents")
    index = (
        get_or_create_index(documents, output_dir)
        if output_dir
        else LexicalIndex.build(documents)
    )
    return index.search(queries, N_MATCHES).withColumnRenamed("query_id", "item_id")


def streamed_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 4,096-token sequences in a single pass and return one row per piece.

    The sequences are written to ``output_dir`` if it is set.
    """
    sequences = pack_online(
        read_table(spark, data_dir, "documents"),
        read_tokenizer(WORD_TOKENIZER),
        STREAM_END_ID,
    )
    if output_dir:
        to_model_inputs(sequences, STREAM_END_ID).write.options(
            **LARGE_ROW_PARQUET_OPTIONS
        ).parquet(output_dir)
    piece_ids = F.substring(
        "ids",
        F.col("offset") * ID_TYPE.itemsize + 1,
        F.col("length") * ID_TYPE.itemsize,
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids_crc32", F.crc32(piece_ids)
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_query() -> Column:
    return F.col("vec_id") % QUERY_ID_STEP == 0


def is_held_out() -> Column:
    """Return a predicate for the deterministic third of ids held out from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_language_model(documents: DataFrame) -> LanguageModel:
    return LanguageModel.fit(documents.where(~is_held_out()))


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    return toxicity.ToxicityModel.fit(documents, labels.where(~is_held_out()))


def get_or_create_index(documents: DataFrame, root: str) -> LexicalIndex:
    """Reuse the stored index for exactly these documents, or build a new one under ``root``."""
    index = StoredIndex(
        documents.sparkSession,
        f"{root}/index-{input_digest(documents.select('doc_id', 'text'))}",
    )
    index.add(documents, batch_id=0)
    return index.open()


def plan_mix(documents: DataFrame) -> DataFrame:
    return mix_sources(documents, word_count("text"), SOURCE_WEIGHTS)


def packing_layout(documents: DataFrame) -> DataFrame:
    """Return each piece's position in its sequence. A checksum replaces the token ids to avoid shuffling them."""
    return pack_pieces(
        tokenize_into_pieces(
            documents, read_tokenizer(WORD_TOKENIZER), WORD_END_ID
        ).drop("ids")
    )


def training_sequences(documents: DataFrame) -> DataFrame:
    """Return the token ids of the sequences described by :func:`packing_layout`."""
    return pack_sequences(
        tokenize_into_pieces(documents, read_tokenizer(WORD_TOKENIZER), WORD_END_ID)
    )
