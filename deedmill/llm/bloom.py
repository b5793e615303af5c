"""Bloom filters that are built in parallel and let most rows bypass a shuffle.

These are blocked Bloom filters: a 64-bit key selects one 64-bit word and one bit in each of its
eight bytes. Only non-zero words are stored, one per row, so a membership test is a broadcast join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from deedmill.llm.text import DOCUMENT_KEY, text_hash
from deedmill.operators.sets import membership
from deedmill.workspace import checkpoint, checkpoint_with_metric

# Size limit for a broadcast filter. Larger filters are folded, which only adds false positives.
MAX_WORDS = 2**22

_KEYS_PER_WORD = 2
# The low bits of a key select the word; the upper 24 select the bits within it.
_WORD_BITS = 40


def _word_index(key: Column, n_words: int) -> Column:
    return key.bitwiseAND(n_words - 1)


def _bit_mask(key: Column) -> Column:
    mask, one = lit(0), lit(1).cast("bigint")
    for byte in range(8):
        bit = (
            shiftright(key, _WORD_BITS + 3 * byte).bitwiseAND(7).cast("int") + 8 * byte
        )
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit))
    return mask


def compute_probes(df: DataFrame, key: Column, n_keys: int) -> tuple[DataFrame, int]:
    """Return each key's ``word`` and ``bits`` in a filter sized for ``n_keys``, and its word count."""
    n_words = 1 << (n_keys // _KEYS_PER_WORD).bit_length()
    return (
        df.select(
            _word_index(key, n_words).alias("word"), _bit_mask(key).alias("bits")
        ),
        n_words,
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of size ``n_words`` (a power of two), stored as its non-zero ``words``."""

    words: DataFrame
    n_words: int

    @classmethod
    def folded(cls, words: DataFrame, n_words: int, max_words: int) -> "BloomFilter":
        """Build a filter, folding it in half with bitwise OR until it has at most ``max_words``."""
        n_words = min(n_words, 1 << (max_words.bit_length() - 1))
        grouped = words.groupBy(_word_index(col("word"), n_words).alias("word"))
        return cls(checkpoint(grouped.agg(bit_or("bits").alias("bits"))), n_words)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        words = broadcast(self.words)
        mask = _bit_mask(key)
        might_contain = (words.word == _word_index(key, self.n_words)) & (
            words.bits.bitwiseAND(mask) == mask
        )
        return df.join(words, might_contain, "left_semi"), df.join(
            words, might_contain, "left_anti"
        )


def _split_by_id_filter(
    docs: DataFrame, annotations: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return candidate matches by id, definite non-matches, and the checkpointed ``annotations``."""
    lookup = annotations.withColumnsRenamed(
        {"doc_id": "listed_id", "text_hash": "listed_hash"}
    )
    lookup, n_ids = checkpoint_with_metric(lookup, count("*"))
    id_filter = BloomFilter.folded(
        *compute_probes(lookup, xxhash64("listed_id"), n_ids), MAX_WORDS
    )
    return *id_filter.split(docs, xxhash64(col("doc_id").cast("bigint"))), lookup


def _matches_document_key(lookup: DataFrame) -> Column:
    same_id = col("doc_id").eqNullSafe(lookup.listed_id)
    if "listed_hash" in lookup.columns:
        return same_id & (text_hash() == lookup.listed_hash)
    return same_id


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join ``annotations``, which has one row per document for a small subset of ``docs``.

    The join key is ``doc_id``, plus ``text_hash`` if ``annotations`` has that column. Only rows
    that match a Bloom filter of the ids take part in the join.
    """
    candidates, unmatched, lookup = _split_by_id_filter(docs, annotations)
    added_columns = [
        lookup[name] for name in annotations.columns if name not in DOCUMENT_KEY
    ]
    joined = candidates.join(lookup, _matches_document_key(lookup), "left").select(
        candidates["*"], *added_columns
    )
    return unmatched.unionByName(joined, allowMissingColumns=True)


def drop_documents(docs: DataFrame, drop_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``drop_keys`` on id and text hash. Most rows bypass the shuffle."""
    candidates, unmatched, lookup = _split_by_id_filter(
        docs, drop_keys.select(*DOCUMENT_KEY)
    )
    return unmatched.union(
        candidates.join(lookup, _matches_document_key(lookup), "left_anti")
    )


def deduplicate_groups(
    docs: DataFrame, members: DataFrame, group_col: str, keep_id_col: str
) -> DataFrame:
    """Keep one row of ``docs`` per ``group_col`` value in ``members``, matched on id and text hash.

    The row whose id equals ``keep_id_col`` is kept, with ties broken by the smallest text hash.
    Documents outside any group bypass the join, except for Bloom filter false positives.
    """
    representatives = (
        members.filter(col("doc_id").eqNullSafe(col(keep_id_col)))
        .groupBy(group_col, "doc_id")
        .agg(F.min("text_hash").alias("text_hash"))
    )
    keep_flags = membership(representatives, members, DOCUMENT_KEY).selectExpr(
        *DOCUMENT_KEY, "in_new AS stays"
    )
    candidates, unmatched, lookup = _split_by_id_filter(docs, keep_flags)
    retained = candidates.join(
        lookup, _matches_document_key(lookup) & ~lookup.stays, "left_anti"
    )
    keyed = retained.select(
        "doc_id", text_hash().alias("text_hash"), struct("*").alias("row")
    )
    return unmatched.union(keyed.dropDuplicates(DOCUMENT_KEY).select("row.*"))
