"""Distinguish random strings from ordinary identifiers using two character-level Markov chains.

Counting and scoring run as Spark expressions. Only the transition counts, a few thousand values
regardless of sample size, are collected to the driver for smoothing.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.llm.expressions import let
from tendertrace.llm.sampling import sample_texts
from tendertrace.llm.tasks import sanitize_text

# State 0 is the start state and also represents any character outside the alphabet.
CHAR_CLASSES = (
    " ",
    string.digits,
    string.ascii_uppercase,
    string.ascii_lowercase,
    "+/=",
    "_-",
)
ALPHABET = "".join(CHAR_CLASSES[1:])
STATE_TO_CLASS = [
    class_index for class_index, chars in enumerate(CHAR_CLASSES) for _ in chars
]
STATES = range(len(STATE_TO_CLASS))
# Minimum interpolation weight of the character-class model in each transition probability.
BACKOFF = 0.2
MILLIBITS_PER_BIT = 1000

# Common source code words, used to generate example identifiers regardless of the corpus content.
CODE_WORDS = """
    abstract access account adapter address application array attribute authentication buffer builder cache callback
    channel check class client column config connection container content context controller count create current
    database default delete directory document download element encoding environment error event exception execute
    export factory field file filter format function get group handler header http image import index initialize input
    instance interface item json key layout length library list listener manager mapping maximum message method model
    module name network next notification number object option output package parameter parse path process property
    provider query queue reader reference request resource response result schema search security server service
    session settings size source start status stream string system table template test thread timeout transaction
    type update user utility validation value version view window worker write
""".split()
N_CODE_PHRASES = 5000


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings versus identifiers, in millibits."""

    log_ratios: tuple[int, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Train on ``token`` and boolean ``is_random``. Nulls are skipped; with empty input all scores are 0."""
        transitions = samples.dropna(subset="is_random").select(
            "is_random", F.explode(_transitions(F.col("token")))
        )
        counts = transitions.groupBy(*transitions.columns).count().collect()
        random_probs, identifier_probs = (
            _smooth_transitions(
                {transition: n for label, transition, n in counts if label == is_random}
            )
            for is_random in (True, False)
        )
        return cls(
            tuple(
                round(MILLIBITS_PER_BIT * math.log2(p / q))
                for p, q in zip(random_probs, identifier_probs)
            )
        )

    def bits(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in bits. Positive values indicate a likely random string."""
        lookup_table = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<long>"
        )
        total = F.aggregate(
            _transitions(token),
            F.lit(0).cast("long"),
            lambda acc, transition: acc + lookup_table[transition],
        )
        return total / MILLIBITS_PER_BIT


def build_training_samples(
    docs: DataFrame,
    max_docs: int = 2000,
    max_chars: int = 1_000_000,
    text_column: str = "text",
) -> DataFrame:
    """Generate synthetic training data for a corpus that has no labelled secrets.

    Negative examples are phrases from `CODE_WORDS` and from a corpus sample (at most ``max_docs`` texts and
    ``max_chars`` characters), formatted in common identifier styles. Positive examples are hashes of those
    phrases in common key encodings.
    """
    texts = sample_texts(
        docs.select(sanitize_text(text_column).alias("text")), max_docs, max_chars
    )
    phrase_pattern = r"(?<![\p{L}\p{N}+/=_-])[A-Za-z][a-z]{0,30}(?: [a-z]{1,30}){1,3}(?![\p{L}\p{N}+/=_-])"
    corpus_phrases = texts.select(
        F.explode(F.regexp_extract_all("text", F.lit(phrase_pattern), 0)).alias(
            "phrase"
        )
    )
    sampled_words = (
        F.lit(CODE_WORDS)[F.pmod(F.xxhash64("id", F.lit(i)), len(CODE_WORDS))]
        for i in range(3)
    )
    phrases = corpus_phrases.select(F.lower("phrase").alias("phrase")).union(
        docs.sparkSession.range(N_CODE_PHRASES).select(F.concat_ws(" ", *sampled_words))
    )

    phrase = F.col("phrase")
    digest = F.sha2("phrase", 256)
    cased_phrase = _choose_by_hash(
        [phrase, phrase, F.initcap(phrase), F.upper(phrase)], "case"
    )
    identifier = F.replace(
        cased_phrase,
        F.lit(" "),
        _choose_by_hash([F.lit(sep) for sep in ("", "", "_", "-", "/")], "joint"),
    )
    suffix = _choose_by_hash(
        [*[F.lit("")] * 5, (F.crc32(phrase) % 3000).cast("string")], "number"
    )
    base64 = F.base64(F.unhex(digest))
    alnum = F.translate(base64, "+/=", "")
    keys = [
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/=", "-_"),
        alnum,
        F.upper(alnum),
        F.lower(alnum),
    ]
    negative_samples = phrases.select(
        F.concat(identifier, suffix).alias("token"), F.lit(False).alias("is_random")
    )
    return negative_samples.union(
        phrases.select(_choose_by_hash(keys, "alphabet"), F.lit(True))
    )


def _choose_by_hash(options: list[Column], salt: str) -> Column:
    return F.array(*options)[F.pmod(F.xxhash64("phrase", F.lit(salt)), len(options))]


def _transitions(token: Column) -> Column:
    """Encode a token's state transitions as indices into the flattened transition matrix."""

    def encode_transitions(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * len(STATES)
            + state,
        )

    characters = F.filter(F.split(token, ""), lambda character: character != "")
    return let(
        F.transform(
            characters, lambda character: F.position(character, F.lit(ALPHABET))
        ),
        encode_transitions,
    )


def _smooth_transitions(counts: dict[int, int]) -> list[float]:
    """Interpolate transition probabilities with character-class ones, backing off more for rare source states."""
    state_counts, class_counts = Counter(), Counter()
    for transition, n in counts.items():
        src, dst = divmod(transition, len(STATES))
        state_counts[src] += n
        class_counts[STATE_TO_CLASS[src], STATE_TO_CLASS[dst]] += n

    def estimate_probability(src: int, dst: int) -> float:
        class_total = sum(
            class_counts[STATE_TO_CLASS[src], dst_class] + 1
            for dst_class in range(len(CHAR_CLASSES))
        )
        class_prob = (
            (class_counts[STATE_TO_CLASS[src], STATE_TO_CLASS[dst]] + 1)
            / class_total
            / len(CHAR_CLASSES[STATE_TO_CLASS[dst]])
        )
        n_observed = counts.get(src * len(STATES) + dst, 0)
        state_prob = (n_observed + len(STATES) * class_prob) / (
            state_counts[src] + len(STATES)
        )
        return (1 - BACKOFF) * state_prob + BACKOFF * class_prob

    return [estimate_probability(src, dst) for src in STATES for dst in STATES]
