"""Named queries that each apply one operator to a full table with standard settings.

The input tables are ``documents (doc_id, text, lang, ...)``, ``benchmark (item_id, text)`` and
``pages (page_id, url, ...)``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.llm.chat_trees import build_chat_trees, read_conversations
from wattmill.llm.decontamination import flag_contaminated
from wattmill.llm.katz import score_corpus, train_katz
from wattmill.llm.language import identify_languages, train_dictionaries
from wattmill.llm.line_dedup import remove_repeated_lines
from wattmill.llm.near_dedup import near_duplicate_classes
from wattmill.llm.packing import tokenize_and_split, pack_pieces
from wattmill.llm.quality import evaluate_quality
from wattmill.llm.substring_dedup import remove_repeated_passages
from wattmill.llm.tables import read_table, stored
from wattmill.llm.token_blocks import encode_corpus
from wattmill.llm.tokenizing import tokenizer_file
from wattmill.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from wattmill.llm.words import split_words

CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 0

# Each URL rule is a (verdict, host, path) tuple.
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing an exact or lightly edited benchmark item, and identify the item."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line spans and return each document's cleaned text and removed spans."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 6 of 7 folds."""
    is_held_out = _in_fold(2, of=7)
    corpus = encode_corpus(
        read_table(spark, data_dir, "documents"), training=~is_held_out
    )
    model = train_katz(corpus)
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_corpus(model, corpus).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return per-document word counts and a hash of the remaining words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_passages(docs).withColumn(
        "kept", split_words(F.col("text"))
    )
    return deduplicated.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and allow/block verdict."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality measures, a short-or-repetitive flag and the filter result."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents"), reported=measures
    )
    base_failed = (F.col("n_words") < 20) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words")
    )
    return evaluated.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    pieces = tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_ID, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Encode conversations as prefix trees and return lengths and hashes of the decoded content."""
    tokenizer_path = tokenizer_file(CHAT_TOKENIZER)
    trees = stored(build_chat_trees(turns, tokenizer_path))
    formatted_turns = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return read_conversations(trees, tokenizer_path).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(formatted_turns, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries trained on 4 of 5 folds.

    ``rejected`` flags predictions whose margin is too small to be reliable.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    predictions = identify_languages(
        docs, train_dictionaries(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out,
        F.col("best_lang").alias("lang_pred"),
        "score",
        "margin",
        "rejected",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether deduplication keeps the document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )
