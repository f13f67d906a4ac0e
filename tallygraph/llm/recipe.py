"""Production settings and helpers for reading and splitting a corpus, shared by the jobs and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.llm import urls
from tallygraph.llm.toxicity import ToxicityModel
from tallygraph.sources.inputs import Inputs, resolve_table_path

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 2
TOKENIZER_FILENAME = "byte_bpe_50k.json"
SENTENCEPIECE_FILENAME = "piece_bpe_32k.model"

URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)


def read(spark: SparkSession, inputs: Inputs, table: str) -> DataFrame:
    """Read a corpus table from Parquet, including any extra columns."""
    return spark.read.parquet(resolve_table_path(spark, inputs, table))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate that is true when ``doc_id`` hashes to ``fold``.

    Uses CRC32 so that other systems can reproduce the split. Null IDs belong to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def fit_toxicity(spark: SparkSession, inputs: Inputs) -> ToxicityModel:
    """Train a toxicity model on the corpus, holding out the first of five folds."""
    return ToxicityModel.fit(
        read(spark, inputs, "documents"),
        read(spark, inputs, "labels").filter(~in_fold(0, 5)),
    )
