"""Jobs that run each operator on a full input table with its production settings.

``documents`` has doc_id, text and lang; ``labels`` has doc_id and toxic; ``pages`` has page_id, url and html;
``embeddings`` has vec_id and embedding.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.llm import pii, quality, urls
from tallygraph.llm.batches import sanitize_text
from tallygraph.llm.fixity import MerkleForest
from tallygraph.llm.jaccard import JaccardJoin
from tallygraph.llm.language import LanguageModel
from tallygraph.llm.neighbors import TopKJoin, quantize
from tallygraph.llm.packing import pack
from tallygraph.llm.recipe import (
    END_OF_DOCUMENT_ID,
    SENTENCEPIECE_FILENAME,
    SEQUENCE_LENGTH,
    TOKENIZER_FILENAME,
    URL_RULES,
    fit_toxicity,
    in_fold,
    read,
)
from tallygraph.llm.segmentation import Segmenter
from tallygraph.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from tallygraph.sources.inputs import Inputs, resolve_table_path


def quality_ledger(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each document's quality metrics and failed rules, and apply the current policy.

    Reads ``documents``.
    """
    metrics_df = quality.apply_policy(
        quality.add_quality_metrics(
            read(spark, inputs, "documents").select("doc_id", "text")
        )
    )
    base_failed = (~quality.BASE_POLICY.keeps(F.col("failed_bits"))).alias(
        "base_failed"
    )
    base_metrics = quality.METRIC_COLUMNS[:5]
    extra_metrics = quality.METRIC_COLUMNS[5:]
    return metrics_df.select(
        "doc_id",
        *base_metrics,
        base_failed,
        "kept",
        "failed_bits",
        "policy",
        *extra_metrics,
    )


def quality_ablations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report, per policy, how many documents and words are filtered out solely because of each quality rule.

    Reads ``documents``.
    """
    return quality.compute_ablations(
        quality.add_quality_metrics(read(spark, inputs, "documents"))
    )


def toxicity_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score every document for toxicity. Labels in the 20% ``held_out`` split are reserved for evaluation.

    Reads ``documents`` and ``labels``.
    """
    scored = fit_toxicity(spark, inputs).score(read(spark, inputs, "documents"))
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def similar_documents(
    spark: SparkSession, inputs: Inputs, *, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and count its edges in the similarity graph.

    Reads ``documents``.
    """
    return JaccardJoin(width, threshold).components(read(spark, inputs, "documents"))


def best_segmentations(
    spark: SparkSession,
    inputs: Inputs,
    *,
    n_best: int = 4,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Compute each document's n-best SentencePiece segmentations, and check that the ids decode back to the text.

    Reads ``documents``.
    """
    segmenter = Segmenter(resolve_tokenizer_path(SENTENCEPIECE_FILENAME, tokenizer_dir))
    docs = read(spark, inputs, "documents").select("doc_id", "text")
    decoded = segmenter.decode(segmenter.encode(docs, n_best), text="decoded")
    round_trip = (F.col("decoded") == sanitize_text()).alias("round_trip")
    return decoded.select(
        "doc_id",
        F.size("ids").alias("n_pieces"),
        "ids",
        "score",
        "alternatives",
        round_trip,
    )


def url_verdicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Classify each page's URL as allowed or blocked. A model trained on the rule-labeled URLs classifies the rest.

    Reads ``pages``.
    """
    pages = read(spark, inputs, "pages").select("page_id", "url")
    classified = urls.classify_urls(
        pages, URL_RULES, urls.UrlModel.fit(urls.apply_rules(pages, URL_RULES))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def document_languages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Predict each document's language. The 25% ``held_out`` split is excluded from training for use in evaluation.

    Reads ``documents``.
    """
    docs = read(spark, inputs, "documents").withColumn("held_out", in_fold(2, 4))
    predictions = LanguageModel.fit(docs.filter("NOT held_out")).predict(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "runner_up", "ambiguous"
    )


def personal_data(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the PII spans in each document, with per-kind counts and a SHA-256 digest of the base recognizers' spans.

    Reads ``documents``.
    """
    spans_df = pii.find_spans(read(spark, inputs, "documents").select("doc_id", "text"))
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *(
            count_base_spans(recognizer.kind)
            for recognizer in pii.RECOGNIZERS
            if recognizer.base
        ),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        F.col("spans.score").alias("scores"),
    )


def packed_pieces(
    spark: SparkSession,
    inputs: Inputs,
    *,
    length: int = SEQUENCE_LENGTH,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences, and return each piece's placement and a checksum of its token ids.

    Reads ``documents``.
    """
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    pieces = tokenize_and_chunk(
        read(spark, inputs, "documents"), tokenizer_path, length, END_OF_DOCUMENT_ID
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), length
    ).pieces


def nearest_vectors(
    spark: SparkSession,
    inputs: Inputs,
    *,
    k: int = 20,
    query_every: int = 20,
    scale: float = 64.0,
) -> DataFrame:
    """Run an exact top-k inner product search over the quantized vectors for each id divisible by ``query_every``.

    Reads ``embeddings``.
    """
    vectors = read(spark, inputs, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), scale).alias("vector")
    )
    return TopKJoin(k).search(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors
    )


def archive_faults(
    spark: SparkSession,
    inputs: Inputs,
    *,
    replicas: Sequence[str] = ("primary", "mirror"),
) -> DataFrame:
    """Compare the replicas of a WARC archive and list every integrity fault with a source to repair it from.

    Reads one directory of WARC files for each of the ``replicas``, which are ordered from most to least trusted.
    """
    return MerkleForest.build(
        spark,
        {replica: resolve_table_path(spark, inputs, replica) for replica in replicas},
    ).audit()
