"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Results are checkpointed to Parquet between stages, so losing
an executor never recomputes more than one stage. All stages except the last preserve their input columns.
The first stage drops null, empty and very short texts; later stages treat any they receive as empty.
The third stage removes duplicate rows. Empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph import scratch
from tallygraph.llm import pii, quality, recipe
from tallygraph.llm.jaccard import JaccardJoin
from tallygraph.llm.packing import pack
from tallygraph.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the current quality policy."""
    return quality.filter_by_policy(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the corpus's labelled documents and keep those it predicts as non-toxic."""
    return recipe.fit_toxicity(spark, sf_dir).keep_harmless(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the lowest id per group."""
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` for texts that changed."""
    return pii.redact(docs, length="n_chars" if "n_chars" in docs.columns else None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into sequences.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset, ids`` for each chunk.
    """
    seq_length = recipe.SEQUENCE_LENGTH
    chunks = tokenize_and_chunk(
        docs,
        resolve_tokenizer_path(recipe.TOKENIZER_FILENAME),
        seq_length,
        recipe.END_OF_DOCUMENT_ID,
    )
    packed = pack(chunks, seq_length).pieces.withColumn("ids_crc32", F.crc32("ids"))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_copies),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain the ``labels`` table."""
    docs = recipe.read(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = scratch.save(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs
