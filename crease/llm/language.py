"""Language identification from a text and from what is known about its source.

Bayes' rule combines how likely each language makes the text, how often pages
of that language carry the declared markup language, and a prior for the host.
A host's prior leans on that of its address suffix, and that on all rows, the
more the fewer rows it has.  All counts come from grouped aggregation over
every row, taking for each row the language that its text alone suggests.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm.support import released, stored, text_chunks, text_of

GRAMS = 1 << 16  # hashed sequences of three bytes
UNKNOWN = "und"
# Everything but letters reads as a space.
LETTERS = np.full(256, 32, np.uint8)
LETTERS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
LETTERS[128:] = np.arange(128, 256)


def grams(data: np.ndarray) -> np.ndarray:
    """The hashed three bytes from every position, but the last two."""
    letters = LETTERS[data].astype(np.uint32)
    return (letters[:-2] | letters[1:-1] << np.uint32(8) | letters[2:] << np.uint32(16)) * np.uint32(2654435761) >> np.uint32(16)


def readable(column: str) -> Column:
    """The form in which the model takes a text: in lower case, with room after it."""
    return F.concat(F.lower(text_of(column)), F.lit("   "))


def train(texts: DataFrame, rows_per_language: int = 1000, least_rows: int = 10, most_languages: int = 256) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each three bytes in them.

    ``texts`` has the columns ``text`` and ``declared``.  About
    ``rows_per_language`` rows of each declared language are read, or all if
    it has fewer, so a rare language is learnt as well as a common one.  Which
    rows those are follows from their texts alone.  Labels that are no language
    code of two or three letters are left out, as are those with less than
    ``least_rows`` rows, too few to learn from.  If more than ``most_languages``
    are left, the most frequent are learnt; each takes 256 KB.  The last row is the unknown language, in which all are equally likely.
    """
    labelled = texts.where((F.col("declared") != UNKNOWN) & F.col("declared").rlike("^[a-z]{2,3}$"))
    shares = labelled.groupBy("declared").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= least_rows)
    shares = shares.orderBy(F.desc("rows"), "declared").limit(most_languages).select("declared", (rows_per_language / F.col("rows")).alias("share"))
    drawn = F.pmod(F.xxhash64("text", F.lit(5)), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.join(F.broadcast(shares), "declared").where(drawn < F.col("share")).select("text", "declared")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        language, counts = None, np.zeros(GRAMS, np.int64)
        for batch in batches:
            declared = batch.column(1).to_pylist()
            for first, last, data, ends in text_chunks(batch.column(0)):
                for row in range(first, last):
                    if declared[row] != language:
                        if language is not None:
                            yield learnt(language, counts)
                        language, counts = declared[row], np.zeros(GRAMS, np.int64)
                    counts += np.bincount(grams(data[ends[row - first] : ends[row - first + 1]]), minlength=GRAMS)
        if language is not None:
            yield learnt(language, counts)

    def learnt(language: str, counts: np.ndarray) -> pa.RecordBatch:
        known = np.log((counts + 0.1) / (counts + 0.1).sum()).astype(np.float32)
        return pa.RecordBatch.from_arrays([pa.array([language]), pa.array([known.tobytes()])], ["language", "known"])

    by_language = sample.repartition("declared").sortWithinPartitions("declared")
    model = sorted(by_language.mapInArrow(count, "language string, known binary").collect())
    known = [np.frombuffer(row.known, np.float32) for row in model]
    return [row.language for row in model] + [UNKNOWN], np.vstack([*known, np.full(GRAMS, -np.log(GRAMS), np.float32)])


def text_evidence(rows: DataFrame, model: np.ndarray) -> DataFrame:
    """Add ``likelihood``, the log likelihood of the column ``text`` in each language, and drop the text.

    Three bytes overlap, so each counts a third.  A text without letters has
    NULL.
    """
    columns = [name for name in rows.columns if name != "text"]
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores: list = []
            for first, last, data, ends in text_chunks(batch.column(len(columns))):
                codes = grams(data)
                # No three bytes reach from one text into the next.
                inner = np.ones(len(codes) + 2, bool)
                inner[ends[1:] - 1] = inner[ends[1:] - 2] = False
                blank = LETTERS[data] == 32
                letters = np.add.reduceat(~blank, ends[:-1])
                sums = np.stack([np.add.reduceat(np.where(inner[:-2], row[codes], 0), ends[:-1], dtype=np.float64) for row in model], axis=1) / 3
                scores += [score if any_letters else None for score, any_letters in zip(sums.tolist(), letters.tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.list_(pa.float64()))], [*columns, "likelihood"])

    schema = rows.select(*columns).schema.add("likelihood", T.ArrayType(T.DoubleType()))
    return rows.select(*columns, "text").mapInArrow(released(score), schema)


def host_of(address: Column) -> Column:
    """Host name of an address, in lower case."""
    return F.lower(F.nullif(F.regexp_extract(address, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit("")))


def identify(
    rows: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    declared: Column | None = None,
    host: Column | None = None,
    own_rows: float = 5.0,
) -> DataFrame:
    """Find the language of every text.

    ``declared`` is the markup's language and ``host`` the name of the source;
    what follows the last dot of the host is its address suffix.  Either may
    be NULL and then says nothing.  ``own_rows`` is how many rows a host or
    suffix needs for its own counts to weigh as much as those it leans on.

    Returns the id, ``language``, its ``probability`` and ``text_language``,
    which the text alone suggests, one row per input row.  Texts that fit no
    known language, and those without letters, NULL or empty, are ``und``.
    """
    declared = F.lower(F.split_part(F.replace((declared if declared is not None else F.lit(None)).cast("string"), F.lit("_"), F.lit("-")), F.lit("-"), F.lit(1)))
    host = (host if host is not None else F.lit(None)).cast("string")
    rows = rows.select(F.col(id_column).alias("id"), F.nullif(F.trim(declared), F.lit("")).alias("declared"), host.alias("host"), readable(text_column).alias("text"))
    languages, model = train(rows)
    places = range(len(languages))
    suffix = F.when(F.col("host").contains("."), F.substring_index("host", ".", -1))
    evidence = text_evidence(rows, model).withColumns({"suffix": suffix, "guess": F.array_position("likelihood", F.array_max("likelihood")).cast("int") - 1})
    evidence = stored(evidence, "language-evidence")

    counts = F.array(*(F.sum((F.col("guess") == place).cast("double")) for place in places))
    of_hosts = stored(evidence.where("guess is not null").groupBy("host", "suffix").agg(counts.alias("counts")), "host-languages")
    add_up = F.array(*(F.sum(F.col("counts")[place]) for place in places))
    total = of_hosts.agg(add_up.alias("counts")).first()["counts"]
    overall = [((count or 0.0) + 1.0) / (sum(count or 0.0 for count in total) + len(places)) for count in total]

    def lean(counts: Column, on: Column) -> Column:
        size = F.aggregate(counts, F.lit(0.0), lambda sum_, count: sum_ + count)
        return F.zip_with(counts, on, lambda count, prior: (count + own_rows * prior) / (size + own_rows))

    everywhere = F.array(*map(F.lit, overall))
    of_suffixes = of_hosts.where("suffix is not null").groupBy("suffix").agg(add_up.alias("suffix_counts"))
    priors = of_hosts.where("host is not null").join(of_suffixes, "suffix", "left")
    suffix_prior = F.coalesce(lean(F.col("suffix_counts"), everywhere), everywhere)
    priors = stored(priors.select("host", lean(F.col("counts"), suffix_prior).alias("prior")), "host-priors")

    # How often each language carries a declaration, relative to all languages.
    per_language = [max(1.0, count or 0.0) for count in total]
    of_declared = evidence.where("guess is not null and declared is not null").groupBy("declared").agg(counts.alias("declared_counts"))
    size = F.aggregate("declared_counts", F.lit(0.0), lambda sum_, count: sum_ + count)
    usual = size / sum(per_language)
    rates = F.array(*((F.col("declared_counts")[place] + own_rows * usual) / (per_language[place] + own_rows) for place in places))
    declarations = stored(of_declared.select("declared", rates.alias("rates")), "declared-languages")

    joined = evidence.join(priors, "host", "left").join(declarations, "declared", "left")
    add_log = lambda score, factor: score + F.log(factor)
    score = F.zip_with("likelihood", F.coalesce("prior", everywhere), add_log)
    score = F.coalesce(F.zip_with(score, F.col("rates"), add_log), score)
    best = F.array_max("score")
    names = F.array(*map(F.lit, languages))
    return joined.withColumn("score", score).select(
        F.col("id").alias(id_column),
        F.coalesce(F.get(names, F.array_position("score", best).cast("int") - 1), F.lit(UNKNOWN)).alias("language"),
        (1 / F.aggregate("score", F.lit(0.0), lambda sum_, each: sum_ + F.exp(each - best))).alias("probability"),
        F.coalesce(F.get(names, F.col("guess")), F.lit(UNKNOWN)).alias("text_language"),
    )


def drop_unknown_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", declared: Column | None = None, host: Column | None = None) -> DataFrame:
    """The rows of ``docs`` whose text is in a known language; all columns.

    Rows without an id are kept; rows that share an id go together.
    """
    found = identify(docs, id_column, text_column, declared, host)
    rejected = stored(found.where(F.col("language") == UNKNOWN).select(F.col(id_column).alias("rejected")), "unknown-language")
    return docs.join(rejected, docs[id_column] == rejected["rejected"], "left_anti")
