"""Corpus jobs. Each applies one operator, with production settings, to a full table in a data directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.llm import (
    bpe,
    jaccard,
    language,
    mixing,
    neighbours,
    packing,
    quality,
    secret_scan,
    sharding,
)
from foldcraft.llm.byte_pairs import BytePairVocabulary
from foldcraft.llm.guess_cost import GuessModel
from foldcraft.llm.tables import (
    read_corpus_table,
    read_documents,
    resolve_vocabulary_path,
)
from foldcraft.llm.token_counts import load_word_pieces, with_token_counts
from foldcraft.runtime import checkpoint_to_shared_dir, new_run_dir

BYTE_PAIR_FILE = "byte_bpe_50k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"

N_SHARDS = 24
QUERY_SAMPLE_INTERVAL = 20

# Temperature sampling shifts weight from large sources, languages and topics to small ones without equalizing them.
MIXTURE_TARGETS = dict.fromkeys(
    ("source", "lang", "topic"), mixing.TemperatureTarget(0.7)
)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> BytePairVocabulary:
    """Load the BPE vocabulary that the jobs use for encoding."""
    return BytePairVocabulary.load(
        resolve_vocabulary_path(BYTE_PAIR_FILE, tokenizer_dir)
    )


def build_secret_scanner(tokenizer_dir: str | None = None) -> secret_scan.SecretScanner:
    """Build a scanner whose guess model uses the vocabulary's words as its dictionary, most frequent first."""
    return secret_scan.SecretScanner(
        GuessModel.of(load_default_vocabulary(tokenizer_dir).whole_words())
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document text statistics and the results of the base filter and the rules learned from ``labels``."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    rules = quality.learn_quality_rules(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.with_verdicts(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return encode_with_digests(
        read_documents(spark, data_dir), load_default_vocabulary(tokenizer_dir)
    ).drop("ids")


def encode_with_digests(docs: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Encode documents as little-endian uint32 token ids, with SHA-256 digests of the ids and the decoded text."""
    return bpe.encode_and_decode(docs, vocabulary, packed="<u4").select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack the corpus into 2,048-token sequences, write to ``output_dir`` or a new shared directory, and read back."""
    vocabulary = load_default_vocabulary(tokenizer_dir)
    layout = packing.SequenceLayout.of(vocabulary)
    sequences_df = packing.pack_sequences(
        read_documents(spark, data_dir), vocabulary, layout
    )
    return packing.write_packed(sequences_df, layout, output_dir or new_run_dir(spark))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at Jaccard similarity 0.8 on five-word shingles."""
    return jaccard.jaccard_groups(read_documents(spark, data_dir))


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate under ``MIXTURE_TARGETS`` and whether it is sampled (``copies`` is 1)."""
    enriched_df = mixing.with_words_and_topic(read_documents(spark, data_dir))
    strata_df = checkpoint_to_shared_dir(
        enriched_df.select("doc_id", *MIXTURE_TARGETS, "n_tokens")
    )
    return mixing.with_sample_counts(
        strata_df, mixing.fit_mixture(strata_df, MIXTURE_TARGETS)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    filters = language.learn_language_filters(docs.filter("NOT held_out"))
    return language.with_language(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words, greedy word-piece tokens, and words that cannot be tokenized."""
    automaton = load_word_pieces(
        resolve_vocabulary_path(WORD_PIECE_FILE, tokenizer_dir)
    )
    counts_df = with_token_counts(read_documents(spark, data_dir), automaton)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of each embedding whose id is divisible by ``QUERY_SAMPLE_INTERVAL``."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's record size, checksum, shard and slot, plus its shard after scaling out by one shard.

    A record is the UTF-8 text (empty for null) plus an 8-byte id. The placement policy (``law``) is ``key``: the shard
    depends only on the id and the shard count, and adding a shard moves rows only into the new shard.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    records_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("bigint") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = sharding.with_shard_and_slot(
        records_df, sharding.build_uniform_tree(N_SHARDS)
    )
    return sharded_df.withColumn(
        "grown_shard",
        sharding.assign_shard(
            F.col("doc_id"), sharding.build_uniform_tree(N_SHARDS + 1)
        ),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, counts by kind, and a digest of the fixed-format spans.

    A fixed-format secret spans its whole match, so an assignment's span runs from its key to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_by_kind(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    scanner = replace(build_secret_scanner(tokenizer_dir), whole_assignments=True)
    return secret_scan.with_secrets(read_documents(spark, data_dir), scanner).select(
        "doc_id",
        *map(count_by_kind, secret_scan.FIXED_KINDS),
        F.sha2(format_spans(filter_by_kind(*secret_scan.FIXED_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_by_kind("password"),
        F.array_max("secrets.guess_cost").alias("top_guess_cost"),
    )
