"""Rarest-first word ordering, which keeps joins on words selective."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    desc,
    explode,
    length,
    lit,
    sort_array,
    struct,
    transform,
)

from shelfmark.functions.text import ColumnOrName
from shelfmark.plans.checkpoints import Staged

_MAX_COMMON_WORDS = 2000
_MIN_DOCUMENT_FREQUENCY = 200
# Below this table size, no word appears in enough rows to slow down a join.
_SMALL_TABLE_BYTES = 8 * 1024 * 1024


def common_words(table: Staged, words: ColumnOrName) -> list[str]:
    """Return up to 2,000 words with the highest document frequency in the array column ``words`` of ``table``."""
    if table.size < _SMALL_TABLE_BYTES:
        return []
    word_counts = (
        table.frame.select(explode(words).alias("word")).groupBy("word").count()
    )
    frequent_words = word_counts.where(f"count >= {_MIN_DOCUMENT_FREQUENCY}").orderBy(
        desc("count"), "word"
    )
    return [row.word for row in frequent_words.take(_MAX_COMMON_WORDS)]


def sort_by_rarity(words: ColumnOrName, frequent_words: Sequence[str]) -> Column:
    """Sort an array of words with ``frequent_words`` last, breaking ties by descending length."""

    def sort_key(word: Column) -> Column:
        is_rare = ~word.isin(list(frequent_words)) if frequent_words else lit(True)
        return struct(is_rare, length(word), word.alias("word"))

    return sort_array(transform(words, sort_key), asc=False)["word"]
