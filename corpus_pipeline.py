"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. All stages except the last
return document rows unchanged, preserving any extra columns regardless of their names. Every stage processes texts
without truncation and returns no rows for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.llm import jobs
from halfstar.llm.mixing import apply_mix, word_count
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.llm.workers import LARGE_ROW_PARQUET_OPTIONS
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.versions import input_digest

SEQUENCES = "sequences"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not confidently identified as a corpus language.

    The minimum score is inclusive, regardless of which language wins a tie. The filter depends only on the text, so
    duplicate rows are kept or dropped together and nulls in other columns have no effect.
    """
    return jobs.fit_language_model(docs).keep_recognised(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``labels`` and drop texts that score at or above its threshold.

    Null and empty texts are kept. The filter depends only on the text, so duplicate rows are kept or dropped together,
    even if their id is null.
    """
    return jobs.fit_toxicity_model(
        docs, jobs.read_table(spark, sf_dir, "labels")
    ).keep_harmless(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null ids sort last, and identical rows are kept once. All texts without words, including nulls, form one group.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times, preserving its id, to reach the target source proportions.

    Null is treated as a separate source, null or empty texts have zero weight, and duplicate rows are sampled equally
    often. Ties between documents of equal size are broken by a hash of the id, so the result is deterministic.
    """
    return apply_mix(docs, word_count("text"), jobs.plan_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. A repeated document is packed once per ``copy``.

    A null or empty text yields only the end token, and rows with null ids are packed normally. Chunks are
    hash-partitioned into groups, and chunks of equal length within a group are ordered by id.
    """
    return jobs.packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the sequence layout.

    Each stage writes a table named after it, which the next stage reads. The packed token ids go to ``sequences``.
    Rerunning with the same output directory reuses completed tables unless the documents or labels have changed.
    """
    output = OutputFolder(spark, output_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    digest = (
        input_digest(docs, jobs.read_table(spark, sf_dir, "labels"))
        if output_dir
        else None
    )
    for name, stage in STAGES:
        stage_input = docs
        docs = output.table(name).read_or_build(
            partial(stage, spark, docs, sf_dir), made_from=digest
        )
    if not output.table(SEQUENCES).holds(digest):
        output.table(SEQUENCES).replace(
            jobs.training_sequences(stage_input),
            made_from=digest,
            **LARGE_ROW_PARQUET_OPTIONS,
        )
    return docs
