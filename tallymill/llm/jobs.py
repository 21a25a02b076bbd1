"""Jobs that run each operator on its full input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, sha2, size

from tallymill.llm.chat import build_training_examples
from tallymill.llm.embedding_dedup import find_near_duplicate_vectors
from tallymill.llm.jaccard_join import jaccard_components
from tallymill.llm.line_dedup import dedup_lines
from tallymill.llm.mixing import assign_copies, cyclic_weights
from tallymill.llm.permutation_index import PermutationIndex
from tallymill.llm.quality import score_quality, train_quality_model
from tallymill.llm.sentencepiece_bpe import encode_texts
from tallymill.llm.tables import read_table
from tallymill.llm.token_files import read_token_files, write_token_files
from tallymill.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model
from tallymill.scratch import scratch_path
from tallymill.sources.tables import DataLocation

# Default mix: cyclic source weights, word budget as a multiple of corpus size, and maximum epochs.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2.0


def piece_digests(
    spark: SparkSession, data: DataLocation, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece, and hash both results."""
    docs = read_table(spark, data, "documents").select("doc_id", "text")
    return encode_texts(docs, tokenizer, with_decoded=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("ARRAY<STRING>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_digests(
    spark: SparkSession,
    data: DataLocation,
    *,
    store: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to seekable token files, then read back and checksum each document."""
    output_dir = store or scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data, "documents"), output_dir, tokenizer, end_id
    )
    tokenized_docs = read_token_files(spark, output_dir, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(
    spark: SparkSession, data: DataLocation, *, threshold: float = 0.8
) -> DataFrame:
    """Remove exact and near-duplicate lines across documents, keeping the first occurrence."""
    return dedup_lines(
        read_table(spark, data, "documents").select("doc_id", "text"), threshold
    )


def document_components(
    spark: SparkSession, data: DataLocation, *, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their word n-grams."""
    return jaccard_components(read_table(spark, data, "documents"), width, threshold)


def embedding_neighbors(
    spark: SparkSession, data: DataLocation, *, top: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the nearest neighbors of each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, data, "embeddings")
    queries = embeddings.filter(col("vec_id") % query_every == 0)
    return PermutationIndex.build(embeddings).search(queries, top)


def embedding_components(
    spark: SparkSession, data: DataLocation, *, threshold: float = 0.95
) -> DataFrame:
    """Group embeddings into components by cosine similarity and mark one per component as kept."""
    return find_near_duplicate_vectors(read_table(spark, data, "embeddings"), threshold)


def quality_scores(
    spark: SparkSession, data: DataLocation, *, threshold: float = 0.5
) -> DataFrame:
    """Score document quality with a weakly supervised model trained on heuristics alone."""
    docs = read_table(spark, data, "documents")
    return score_quality(docs, train_quality_model(docs), threshold).select(
        "doc_id", "score", "kept"
    )


def toxicity_scores(
    spark: SparkSession, data: DataLocation, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data, "documents")
    labels = read_table(spark, data, "labels")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~_is_held_out())), threshold
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(
    spark: SparkSession,
    data: DataLocation,
    *,
    budget: float = MIX_BUDGET,
    max_epochs: float = MIX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the word count each document contributes to the default mix, and its source's target."""
    docs = read_table(spark, data, "documents").select("doc_id", "text", "source")
    mix = assign_copies(docs, cyclic_weights(MIX_WEIGHTS), budget, max_epochs, seed)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def chat_examples(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Build one training example per assistant turn, with all earlier turns as its context."""
    return build_training_examples(read_table(spark, data, "conversations"))


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 3 <=> 1")
