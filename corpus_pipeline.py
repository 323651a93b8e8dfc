"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. It
processes the full output of the previous stage, and all but the last preserve the input columns.
Every stage accepts an empty DataFrame and handles texts of any length without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.llm.decontamination import drop_contaminated
from wattmill.llm.line_dedup import remove_repeated_lines
from wattmill.llm.near_dedup import drop_near_duplicates
from wattmill.llm.packing import tokenize_and_split, pack_pieces
from wattmill.llm.quality import filter_by_quality
from wattmill.llm.queries import END_ID, PACKING_TOKENIZER, SEQUENCE_TOKENS
from wattmill.llm.tables import read_table, stored
from wattmill.llm.tokenizing import tokenizer_file
from wattmill.llm.words import WORD


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including all null and empty texts."""
    return filter_by_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line sequences and drop documents this leaves wordless.

    ``n_chars`` is recomputed for modified texts. Null ids are dropped and one row is kept per id.
    """
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("given"))
    )
    is_unchanged = F.col("n_removed") == 0
    original = F.col("given")
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.when(is_unchanged, original["n_chars"]).otherwise(
            F.length("text")
        ),
    }
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(WORD))
    output_columns = [
        updated_columns.get(name, original[name]) for name in docs.columns
    ]
    return filtered_df.select(output_columns).toDF(*docs.columns)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster; null and blank texts form one cluster.

    Null ids are dropped and one row is kept per id.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for any id, including null, whose text contains a ``benchmark`` table item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split each row and pack the pieces into sequences; null text counts as empty."""
    tokenizer = tokenizer_file(PACKING_TOKENIZER)
    pieces = tokenize_and_split(docs, tokenizer, SEQUENCE_TOKENS, END_ID, by_word=True)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
