"""Pipeline that turns raw documents into a tokenised training mix.

Each stage consumes the full output of the previous one. Results are written as Parquet to the
shared checkpoint directory, so losing an executor recomputes at most part of one stage.

    python corpus_pipeline.py run --data /warehouse --output /corpus/tokenised
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from tallymill.cli import main
from tallymill.llm.jaccard_join import drop_near_duplicates
from tallymill.llm.jobs import MIX_BUDGET, MIX_EPOCHS, MIX_WEIGHTS
from tallymill.llm.line_dedup import dedup_lines
from tallymill.llm.mixing import mix_sources, cyclic_weights
from tallymill.llm.sentencepiece_bpe import encode_texts
from tallymill.llm.tables import SCHEMAS, read_table
from tallymill.llm.toxicity import drop_toxic, train_toxicity_model
from tallymill.llm.workspace import workspace


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus and drop documents that become blank as a result."""
    packed_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    deduped_df = dedup_lines(packed_df).filter(
        (col("n_removed") == 0) | col("text").rlike(r"\S")
    )
    row = col("row").withField("text", col("text"))
    row = row.withField("n_chars", length("text").cast("bigint"))
    return deduped_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (word 5-gram Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match the default mixture weights."""
    return mix_sources(docs, cyclic_weights(MIX_WEIGHTS), MIX_BUDGET, MIX_EPOCHS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, followed by the EOS id."""
    encoded_df = encode_texts(docs).drop("text")
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the directory ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with workspace(spark) as run_workspace:
        for name, stage in upstream_stages:
            with workspace(spark) as stage_workspace:
                docs = stage_workspace.keep(stage(spark, docs, sf_dir), name)
        return run_workspace.keep(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    main(jobs={"run": run}, tables=SCHEMAS)
