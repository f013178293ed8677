"""Encode text to token ids and decode it again, matching the output of the `tokenizers` library.

Word frequencies are counted in one pass. Frequent words are encoded once and compiled into a lexicon
that executors memory-map; all other words are encoded on the fly. The lexicon is only a cache:
any lexicon for the same tokenizer, even an empty one, produces the same ids.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.execution import pin_as_table
from tendertrace.llm.arrays import to_list_array, factorize, list_lengths, list_sums
from tendertrace.llm.bpe.lexicon import Lexicon
from tendertrace.llm.bpe.merging import SHORT_WORD_LENGTH, BpeMerger
from tendertrace.llm.bpe.splitting import PreTokenizer, is_supported
from tendertrace.llm.tasks import (
    apply_arrow_udf,
    distribute_file,
    prepare_session,
    sanitize_text,
    with_computed_columns,
    with_struct_fields,
)

MAX_LEXICON_WORDS = 150_000


@dataclass(frozen=True)
class Codec:
    """The `SparkFiles` names of a tokenizer file and its compiled lexicon."""

    tokenizer: str
    lexicon: str


def load_codec(spark: SparkSession, tokenizer_file: str | Path) -> Codec:
    """Distribute a `tokenizers` JSON file and an empty lexicon to the executors.

    The file must define a lowercasing BPE tokenizer with an end-of-word suffix.
    """
    content = Path(tokenizer_file).read_bytes()
    config = json.loads(content)
    model = config["model"]
    is_plain_bpe = not any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    if not (is_plain_bpe and model.get("end_of_word_suffix") and is_supported(config)):
        raise ValueError(
            f"{tokenizer_file} is not a lower-casing byte-level BPE tokenizer with word ends."
        )
    prepare_session(spark)
    return Codec(
        distribute_file(spark, content, ".json"),
        distribute_file(spark, Lexicon.compile({}).to_bytes(), ".arrow"),
    )


def compile_lexicon(
    docs: DataFrame,
    codec: Codec,
    max_words: int = MAX_LEXICON_WORDS,
    text_col: str = "text",
) -> Codec:
    """Return a codec whose lexicon holds up to ``max_words`` of the most frequent words in all of ``docs``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, words = factorize(
                _load_tokenizer(codec.tokenizer).splitter.words(batch[0]).values
            )
            yield pa.record_batch(
                {"word": words.cast(batch[0].type), "uses": np.bincount(codes)}
            )

    word_counts = pin_as_table(
        docs.select(sanitize_text(text_col).alias("text"))
        .mapInArrow(count_words, "word string, uses long")
        .filter(F.octet_length("word") <= SHORT_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    frequent_words = word_counts.filter(
        F.col("uses") > _find_frequency_cutoff(word_counts, max_words)
    ).select("word")
    encoded_words = with_computed_columns(
        frequent_words,
        "word",
        "ids array<int>",
        lambda words: [_load_tokenizer(codec.tokenizer).merger.encode(words)],
    )
    lexicon = Lexicon.compile(dict(encoded_words.collect()))
    return Codec(
        codec.tokenizer,
        distribute_file(docs.sparkSession, lexicon.to_bytes(), ".arrow"),
    )


def encode(docs: DataFrame, codec: Codec, text_col: str = "text") -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of the full text.

    Null or blank text yields no tokens. Special tokens are not added, but any in the text are mapped to their ids.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        tokenizer = _load_tokenizer(codec.tokenizer)
        words = tokenizer.splitter.words(texts)
        codes, uniques = factorize(words.values)
        cached_ids = _load_lexicon(codec.lexicon).look_up(uniques)
        misses = np.flatnonzero(list_lengths(cached_ids) == 0)
        indices = np.arange(len(uniques))
        indices[misses] = len(uniques) + np.arange(len(misses))
        word_tokens = pa.concat_arrays(
            [cached_ids, tokenizer.merger.encode(uniques.take(misses))]
        ).take(indices[codes])
        return [
            to_list_array(
                word_tokens.flatten(),
                list_sums(list_lengths(word_tokens), list_lengths(words)),
            )
        ]

    return with_computed_columns(docs, text_col, "ids array<int>", encode_batch)


def decode(df: DataFrame, codec: Codec, ids_col: str = "ids") -> DataFrame:
    """Add a ``decoded`` column of space-separated vocabulary tokens, including special tokens.

    This matches `tokenizers` when no decoder is configured. Null lists, null ids and unknown ids yield no tokens.
    """

    def decode_batch(batch: pa.Array) -> list[pa.Array]:
        tokenizer = _load_tokenizer(codec.tokenizer)
        if tokenizer.has_decoder:
            raise ValueError(
                "Tokenizer files with a decoder of their own cannot be decoded."
            )
        flat_ids = batch.flatten().fill_null(-1).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(tokenizer.spellings))
        tokens = to_list_array(
            tokenizer.spellings.take(flat_ids[is_valid]),
            list_sums(is_valid, list_lengths(batch)),
        )
        return [pc.binary_join(tokens, pa.scalar(" ", pa.large_string()))]

    ids_or_empty = F.coalesce(F.col(ids_col), F.array().cast("array<int>"))
    return with_struct_fields(
        df,
        apply_arrow_udf(df.sparkSession, ids_or_empty, "decoded string", decode_batch),
    )


def _find_frequency_cutoff(word_counts: DataFrame, max_words: int) -> int:
    """Return the lowest frequency exceeded by at most ``max_words`` words, using a histogram to avoid sorting them."""
    cumulative_words = 0
    for freq, n_words in (
        word_counts.groupBy("uses")
        .count()
        .orderBy(F.desc("uses"))
        .limit(max_words + 1)
        .collect()
    ):
        cumulative_words += n_words
        if cumulative_words > max_words:
            return freq
    return 0


@dataclass(frozen=True)
class _Tokenizer:
    splitter: PreTokenizer
    merger: BpeMerger
    spellings: pa.Array
    has_decoder: bool


@lru_cache(maxsize=1)
def _load_tokenizer(name: str) -> _Tokenizer:
    config = json.loads(Path(SparkFiles.get(name)).read_bytes())
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in config["added_tokens"]}
    vocabulary = pa.array(
        [id_to_token[token_id] for token_id in range(len(id_to_token))],
        pa.large_string(),
    )
    return _Tokenizer(
        PreTokenizer(config), BpeMerger(config), vocabulary, bool(config["decoder"])
    )


@lru_cache(maxsize=1)
def _load_lexicon(name: str) -> Lexicon:
    return Lexicon.map_file(SparkFiles.get(name))
