"""Token counts per document through two tiers of word lengths.

The vocabulary joins no characters across a space, so a text's token count is
the sum over its space-separated words.  The lengths of frequent words are
counted once on a bounded sample and broadcast; every other word is encoded
where it occurs and kept in the worker's cache.  No word is ever shuffled.
The sample only decides which words are looked up early, never a count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.support import WordCache, text_of, vocabulary_path

MODEL = "piece_bpe_32k.model"
SPACED = re.compile(" +[^ ]*")


@cache
def _processor(name: str, folder: str | None):
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(name, folder))
    if any("▁" in processor.id_to_piece(i).lstrip("▁") for i in range(processor.get_piece_size())):
        raise ValueError(f"{name} has pieces that join words; its counts cannot be summed by word")
    return processor


def words(text: str) -> list[str]:
    """Split a text so that the words' token counts add up to the text's.

    A word keeps the spaces before it but one, which the encoder adds again.
    U+2581 is how the vocabulary writes a space, so it counts as one.
    """
    if "▁" in text:
        text = text.replace("▁", " ")
    found = text.split(" ")
    if "" in found:
        found = [word[1:] for word in SPACED.findall(" " + text)] if text else []
    return found


def word_length(word: str, model: str = MODEL, folder: str | None = None) -> int:
    """Number of tokens of one word of :func:`words`; a lone space is one token."""
    return len(_processor(model, folder).encode(word)) if word else 1


def frequent_word_lengths(texts: DataFrame, model: str = MODEL, folder: str | None = None, sample_rows: int = 2000, size: int = 1 << 16) -> dict[str, int]:
    """Token counts of up to ``size`` frequent words of at most 64 characters.

    ``texts`` has one column.  The words are those of about ``sample_rows``
    rows, which bounds the one task that counts them and the table.
    """
    share = min(1.0, sample_rows / max(1, texts.count()))

    def top(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(words(text))
        found = [word for word, _ in counts.most_common(size) if len(word) <= 64]
        lengths = [word_length(word, model, folder) for word in found]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(lengths, pa.int64())], ["word", "length"])

    sample = texts.sample(share, seed=7).limit(2 * sample_rows)
    return dict(map(tuple, sample.mapInArrow(top, "word string, length long").collect()))


def count_tokens(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", model: str = MODEL, folder: str | None = None, context: int = 4096) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds ``context`` tokens.

    Returns the id, ``n_bytes``, ``n_tokens`` and ``over_limit``, one row per
    input row.  NULL and empty texts have no tokens; ids may be NULL or
    repeated, and other columns are ignored.  Special strings inside a text
    are encoded as the vocabulary does by default.
    """
    texts = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_word_lengths(texts.select("text"), model, folder))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length_of = _lengths(model, folder, frequent)
        for batch in batches:
            counts = [sum(map(length_of.__getitem__, words(text))) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    schema = texts.select("id").schema.add("n_bytes", "long").add("n_tokens", "long")
    counted = texts.withColumn("n_bytes", F.octet_length("text").cast("long")).mapInArrow(count, schema)
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > context).alias("over_limit"))


_worker_caches: dict[tuple[str, str | None], WordCache] = {}


def _lengths(model: str, folder: str | None, frequent) -> WordCache:
    """This worker's word lengths, kept from task to task."""
    key = (model, folder)
    if key not in _worker_caches:
        _worker_caches[key] = WordCache(lambda word: word_length(word, model, folder), frequent.value)
    return _worker_caches[key]
