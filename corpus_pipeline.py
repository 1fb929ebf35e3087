"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the source table directory.
Every stage except the last returns documents with only the columns in `DOCUMENT_COLUMNS`.
The first stage drops rows without usable text; the third drops duplicates and rows without an id.
If all documents are filtered out, the remaining stages return empty DataFrames.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storekpi.llm.decontamination import flag_contaminated
from storekpi.llm.jaccard_join import JaccardJoin
from storekpi.llm.language import identify_languages
from storekpi.llm.language_model import TextModel
from storekpi.llm.quality import evaluate_quality
from storekpi.llm.queries import pack_documents, read_table
from storekpi.sources.folders import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a confident language prediction and set `lang` to that language.

    Existing `lang` labels are only used to train the text model. With none, the result is empty.
    """
    predictions = identify_languages(
        docs, TextModel.fit(docs), col("source"), keep=DOCUMENT_COLUMNS
    )
    return (
        predictions.where("kept")
        .withColumn("lang", col("language"))
        .select(DOCUMENT_COLUMNS)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the quality thresholds for their language and source."""
    return (
        evaluate_quality(docs, keep=DOCUMENT_COLUMNS)
        .where("kept")
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return JaccardJoin(docs.select(DOCUMENT_COLUMNS)).survivors()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the benchmark table in `sf_dir`."""
    flagged_docs = flag_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), keep=DOCUMENT_COLUMNS
    )
    return flagged_docs.where("NOT contaminated").select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
