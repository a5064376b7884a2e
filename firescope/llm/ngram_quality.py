"""Quality by perplexity under an interpolated modified Kneser-Ney model.

The model runs over UTF-8 bytes, one model a language, and is trained on
trusted documents.  Counting, continuation counts, discounts and the
interpolation of the orders are DataFrame aggregates and joins of count tables
that are sharded by context.  What comes out is a table of log probabilities
of the n-grams seen and of back-off weights of their contexts, in the shared
run folder.  It may have any size: a task takes the distinct n-grams of
`GROUP_BYTES` of text at a time and looks them up while the table streams by,
so it never holds more than one batch of it.  Documents are scored where they
are, without a shuffle.

A document is kept if its perplexity does not exceed a high quantile of the
trusted documents of its language that the training left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.llm.text_arrays import runs, slices
from firescope.llm.warc import file_system
from firescope.session import new_run_dir, reused

ORDER = 5
GROUP_BYTES = 1 << 22
TRUSTED_BITS = 1 << 26  # 8 MB
BATCH_GRAMS = 1 << 20
HELD_OUT = 5


def gram_codes(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """For each byte, it and the `order` - 1 before it in its text as one number, the byte last; zeros stand before a text."""
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    code = data.astype(np.int64)
    for back in range(1, order):
        code[back:] |= np.where(place[back:] >= back, data[:-back].astype(np.int64) << (8 * back), 0)
    return code


def _gram_counts(order: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = np.array(batch.column("lang").to_pylist(), object)
            for first, data, offsets in slices(batch.column("text")):
                whose = np.repeat(lang[first:first + len(offsets) - 1], np.diff(offsets))
                code = gram_codes(data, offsets, order)
                for name in set(whose):
                    grams, n = np.unique(code[whose == name], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    return count


def train_model(trusted: DataFrame, order: int = ORDER) -> str:
    """Folder of the model table of `trusted` (lang, text): (lang, level, gram, value), sorted.

    Level k in 1..order holds natural log probabilities of n-grams of k bytes;
    level -k the log back-off weights of contexts of k bytes (-0 has none, as
    every byte has a probability).
    """
    counts = trusted.mapInArrow(_gram_counts(order), "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    path = new_run_dir(trusted.sparkSession, "ngrams")
    counts.write.parquet(f"{path}/{order}")
    levels = {order: trusted.sparkSession.read.parquet(f"{path}/{order}")}
    for k in range(order - 1, 0, -1):  # how many different bytes stand before each shorter n-gram
        levels[k] = levels[k + 1].groupBy("lang", F.col("gram").bitwiseAND((1 << 8 * k) - 1).alias("gram")).agg(F.count("*").alias("n"))
    lower, out = None, []
    for k in range(1, order + 1):
        grams = levels[k]
        of = [F.sum((F.col("n") == i).cast("long")).alias(f"t{i}") for i in (1, 2, 3, 4)]
        n1, n2, n3, n4 = (F.greatest(F.col(f"t{i}"), F.lit(1)) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        spare = [F.least(F.greatest(d, F.lit(0.05)), F.lit(i - 0.05)) for i, d in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3), 1)]
        discounts = grams.groupBy("lang").agg(*of).select("lang", *(d.alias(f"d{i}") for i, d in enumerate(spare, 1)))
        cut = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        grams = (grams.join(F.broadcast(discounts), "lang").withColumn("cut", cut)
                 .withColumn("context", F.shiftright("gram", 8)).withColumn("shorter", F.col("gram").bitwiseAND((1 << 8 * (k - 1)) - 1)))
        contexts = grams.groupBy("lang", "context").agg((F.sum("cut") / F.sum("n")).alias("rest"), F.sum("n").alias("all"))
        seen = grams.join(contexts, ["lang", "context"])
        if lower is None:
            seen = seen.withColumn("p_shorter", F.lit(1 / 256))
        else:
            seen = seen.join(lower.withColumnRenamed("gram", "shorter"), ["lang", "shorter"])
        lower = seen.select("lang", "gram", ((F.col("n") - F.col("cut")) / F.col("all") + F.col("rest") * F.col("p_shorter")).alias("p_shorter"))
        lower.write.parquet(f"{path}/p{k}")
        lower = trusted.sparkSession.read.parquet(f"{path}/p{k}")
        out += [lower.select("lang", F.lit(k).alias("level"), "gram", F.log("p_shorter").cast("float").alias("value")),
                contexts.select("lang", F.lit(1 - k).alias("level"), F.col("context").alias("gram"), F.log("rest").cast("float").alias("value"))]
    table = out[0]
    for more in out[1:]:
        table = table.union(more)
    table.sort("lang", "level", "gram").write.parquet(f"{path}/model")
    return f"{path}/model"


def model_runs(files: pyarrow.fs.FileSystem, folder: str) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
    """The model table in pieces: language, level, ascending n-grams and their values."""
    for file in files.get_file_info(pyarrow.fs.FileSelector(folder)):
        if not file.path.endswith(".parquet"):
            continue
        with files.open_input_file(file.path) as source:
            for batch in pyarrow.parquet.ParquetFile(source, read_dictionary=["lang"]).iter_batches(BATCH_GRAMS, columns=["lang", "level", "gram", "value"]):
                lang, level, gram, value = (batch.column(c) for c in ("lang", "level", "gram", "value"))
                level, gram, value = level.to_numpy(), gram.to_numpy(), value.to_numpy()
                for a, b in runs(lang.indices.to_numpy().astype(np.int64) * 64 + level):
                    yield lang[a].as_py(), int(level[a]), gram[a:b], value[a:b]


def log_probabilities(grams: np.ndarray, numbers: dict[str, int], model: Iterable[tuple[str, int, np.ndarray, np.ndarray]], order: int) -> np.ndarray:
    """Natural log probability of the last byte of each n-gram, backing off where it was never seen.

    `grams` ascend without repeats and carry their language's number above
    their `order` bytes.  The pieces of the model may come in any order.
    Without a model of the language the result is not a number.
    """
    low = (1 << 8 * order) - 1
    wanted, shorter = {order: grams}, {}
    for k in range(order, 0, -1):
        lang, code = wanted[k] & ~low, wanted[k] & low
        wanted[1 - k] = lang | code >> 8
        if k > 1:
            wanted[k - 1], shorter[k] = np.unique(lang | code & ((1 << 8 * (k - 1)) - 1), return_inverse=True)
    found = {level: np.full(len(w), np.nan) for level, w in wanted.items()}
    for name, level, known, values in model:
        if name in numbers:
            base = numbers[name] << 8 * order
            a, b = np.searchsorted(wanted[level], [base + int(known[0]), base + int(known[-1]) + 1])
            asked = wanted[level][a:b] - base
            at = np.searchsorted(known, asked)
            hit = known[at] == asked
            found[level][a:b][hit] = values[at[hit]]
    value = found[0] - np.log(256)  # every language of the model has the empty context
    for k in range(1, order + 1):
        if k > 1:
            value = np.nan_to_num(found[1 - k]) + value[shorter[k]]
        value = np.where(np.isnan(found[k]), value, found[k])
    return value


def score_documents(docs: DataFrame, model: str, order: int = ORDER) -> DataFrame:
    """(doc_id, lang, perplexity) of every row; null without text or without a model of the language."""
    def settle(parts: list[tuple], numbers: dict[str, int]) -> None:
        if parts:
            grams = np.unique(np.concatenate([p[0] for p in parts]))
            value = log_probabilities(grams, numbers, model_runs(*file_system(model)), order)
            for own, back, size, found in parts:
                sums = np.bincount(np.repeat(np.arange(len(size)), size), value[np.searchsorted(grams, own)][back], len(size))
                found[:] = np.where(size > 0, np.exp(-sums / np.maximum(size, 1)), np.nan)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, int] = {}
        waiting, parts, held = [], [], 0

        def scored(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
            for doc_id, lang, found in rows:
                yield pa.RecordBatch.from_arrays([doc_id, lang, pa.array(found, mask=np.isnan(found))], ["doc_id", "lang", "perplexity"])

        for batch in batches:
            lang, found = batch.column("lang"), np.full(batch.num_rows, np.nan)
            number = np.array([numbers.setdefault(name, len(numbers)) for name in lang.to_pylist()], np.int64)
            waiting.append((batch.column("doc_id"), lang, found))
            for first, data, offsets in slices(batch.column("text")):
                last, size = first + len(offsets) - 1, np.diff(offsets)
                own, back = np.unique(gram_codes(data, offsets, order) | np.repeat(number[first:last] << 8 * order, size), return_inverse=True)
                parts.append((own, back.astype(np.uint32), size, found[first:last]))
                held += len(data)
                if held >= GROUP_BYTES:
                    settle(parts, numbers)
                    yield from scored(waiting[:-1])
                    waiting, parts, held = waiting[-1:], [], 0
        settle(parts, numbers)
        yield from scored(waiting)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text").mapInArrow(score, f"doc_id {kind}, lang string, perplexity double")


def _likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`docs` without most rows whose doc_id is not in `ids`, so that a join on it moves few texts.

    The ids mark bits of a bitmap of fixed size, which goes to every executor;
    with very many ids it only lets more rows through.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(TRUSTED_BITS))
    marks = ids.groupBy(F.bitmap_bucket_number(bit).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_marks"))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_marks", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (docs.withColumn("_bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(marks), "_bucket")
            .filter(F.getbit(byte, (at % 8).cast("int")) == 1).select(*docs.columns))


def quality_by_perplexity(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, order: int = ORDER) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, kept) of every document.

    `docs` needs doc_id, text and lang; `trusted` holds the doc_id of good
    documents among them.  Four fifths of these train the models, the rest set
    each language's threshold, the given quantile of their perplexity.  A
    language with two trusted texts or more has at least one on either side.  A null
    language counts as the language ''.  Documents without text are not kept.
    Those in a language without trusted documents have no threshold and are
    kept, as nothing speaks against them.
    """
    named = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text")
    trusted = trusted.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType)).distinct()
    # Plain joins on distinct ids: Spark would move a semi-join ahead of what keeps other texts out of its shuffle.
    filled = named.select("doc_id", "lang", (F.col("text") != "").alias("filled")).join(trusted, "doc_id").filter("filled")
    mark = F.xxhash64("doc_id")
    apart = F.pmod(mark, F.lit(HELD_OUT)) == 0
    one_sided = (filled.groupBy("lang").agg(F.min(mark).alias("moved"), F.max(mark).alias("last"), F.min(apart).alias("all"), F.max(apart).alias("any"))
                 .filter("moved < last and all = any").select("lang", "moved"))
    one_sided = F.broadcast(reused(one_sided))  # in these languages one text changes sides
    apart = apart != F.coalesce(mark == F.col("moved"), F.lit(False))
    good = _likely_among(named, trusted).join(trusted, "doc_id")
    model = train_model(good.join(one_sided, "lang", "left").filter(~apart).select("lang", "text"), order)
    path = new_run_dir(docs.sparkSession, "perplexity") + "/scores"
    score_documents(docs, model, order).write.parquet(path)
    scores = docs.sparkSession.read.parquet(path)
    limits = (scores.join(one_sided, "lang", "left").filter(apart).join(trusted, "doc_id", "left_semi")
              .groupBy("lang").agg(F.percentile_approx("perplexity", quantile, 10_000).alias("threshold")))
    fine = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.col("threshold").isNull())
    return scores.join(F.broadcast(limits), "lang", "left").select("doc_id", "lang", "perplexity", "threshold", fine.alias("kept"))
