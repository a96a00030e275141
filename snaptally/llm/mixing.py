"""Mix documents so that their tokens match target weights of domains.

A document need not belong to one domain: a classifier, fitted on documents
with a known domain, gives every text a probability for each.  Each document
then gets a rate, the expected number of times it is used, so that the
expected tokens of every domain match the targets.  The rates solve a
nonnegative least-squares problem by projected gradient steps, each of which
is one Spark aggregation over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.llm.bpe import encode_texts, read_vocabulary
from snaptally.llm.fitting import fit_in_task, parts
from snaptally.llm.text_arrays import list_array, slices, utf8
from snaptally.plans.output import new_version_path, write_table

BINS = 2048
#: Documents with a known domain that the classifier is fitted on, at most.
SAMPLE = 2000
SAMPLE_BYTES = 12 << 20
STEPS = 60
#: The fit ends when every domain is within this share of its target.
CLOSE = 0.002


@dataclass
class Classifier:
    """Weights of hashed byte pairs for each domain."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray


def _pairs(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs in each text."""
    rows = len(at) - 1
    if len(data) < 2:
        return np.zeros((rows, BINS), np.float32)
    pair = (data[:-1].astype(np.int64) * 40503 + data[1:].astype(np.int64) * 9973) % BINS
    doc = np.repeat(np.arange(rows), np.diff(at))
    same = doc[1:] == doc[:-1]
    count = np.bincount((doc[:-1] * BINS + pair)[same], minlength=rows * BINS)
    count = count.reshape(rows, BINS).astype(np.float32)
    return np.sqrt(count / np.maximum(count.sum(1, keepdims=True), 1))


def posteriors(model: Classifier, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The probability of each domain for each text; rows sum to 1."""
    score = (_pairs(data, at) @ model.weights + model.bias).astype(float)
    score = np.exp(score - score.max(1, keepdims=True))
    return score / score.sum(1, keepdims=True)


def fit_classifier(texts: list[bytes], domain: list[str], domains: list[str],
                   steps: int = 300) -> Classifier:
    """Softmax regression; domains without an example keep a small probability."""
    known = np.array([domains.index(d) for d in domain], np.int64)
    share = np.bincount(known, minlength=len(domains)) + 0.5
    model = Classifier(domains, np.zeros((BINS, len(domains)), np.float32),
                       np.log(share / share.sum()).astype(np.float32))
    if not texts:
        return model
    seen = np.concatenate([_pairs(data, at) for _, data, at in parts(texts)])
    truth = np.eye(len(domains), dtype=np.float32)[known]
    for _ in range(steps):
        score = seen @ model.weights + model.bias
        guess = np.exp(score - score.max(1, keepdims=True))
        guess /= guess.sum(1, keepdims=True)
        model.weights += 20 * (seen.T @ (truth - guess) / len(texts) - 1e-5 * model.weights)
    return model


def learn(docs: DataFrame, domain: str, domains: list[str], sample: int = SAMPLE) -> Classifier:
    """Fit the classifier on at most ``sample`` documents whose domain is known."""
    texts = (docs.where(F.col(domain).isin(domains))
             .select(F.xxhash64("doc_id", "text").alias("order"), F.col(domain).alias("domain"),
                     F.coalesce("text", F.lit("")).cast("binary").alias("text")))
    sizes = (texts.select("order", F.length("text").alias("bytes")).orderBy("order").limit(sample)
             .toPandas())
    # ids and sizes first, so that the fit never gets more text than the bound
    picked = sizes["order"][sizes["bytes"].cumsum() <= SAMPLE_BYTES]
    if not len(picked):
        return fit_classifier([], [], domains)

    def fit_rows(rows: pa.Table) -> Classifier:
        rows = rows.sort_by("order")
        return fit_classifier(rows["text"].to_pylist(), rows["domain"].to_pylist(), domains)

    return fit_in_task(texts.where(F.col("order") <= int(picked.max())).dropDuplicates(["order"]),
                       fit_rows)


def _rates(member: np.ndarray, steps: list[np.ndarray], least: float) -> np.ndarray:
    """Rates after the given gradient steps, each followed by the projection."""
    rate = np.ones(len(member))
    for step in steps:
        rate = np.maximum(rate - member @ step, least)
    return rate


def _members(batch: pa.RecordBatch, n: int) -> np.ndarray:
    return batch.column("posterior").flatten().to_numpy().reshape(-1, n)


def domain_rates(docs: DataFrame, targets: dict[str, float], vocabulary_path: str,
                 domain: str = "lang", least: float = 0.0) -> DataFrame:
    """(doc_id, n_tokens, posterior, rate, copies) for every row of ``docs``.

    ``targets`` gives each domain's wanted share of all tokens and
    is scaled to sum to 1; ``domain`` names the column with known domains, which only the
    classifier's sample uses.  n_tokens counts the tokens that the vocabulary
    encodes the text in; null texts have none.  posterior has one probability per domain in the
    order of ``targets``.  copies is the rate rounded up or down by a hash of
    the row, so that its mean over like documents is the rate.

    No rate is under ``least``.  With 0 the tokens stay as many as they are;
    with 1 no document is dropped, and the total is what the scarcest domain
    then needs.
    """
    names = list(targets)
    wanted = np.array([targets[d] for d in names], float)
    wanted /= wanted.sum()
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(learn(docs, domain, names))
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, at = utf8(part.column("text"))
                member = posteriors(model.value, data, at)
                _, tokens = encode_texts(vocabulary.value, data, at)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("salt"), pa.array(tokens),
                     list_array(member.ravel(), np.full(len(member), len(names)), pa.float64())],
                    ["doc_id", "salt", "n_tokens", "posterior"])

    read_from = docs.select(docs["doc_id"].cast("long").alias("doc_id"),
                            F.xxhash64("doc_id", "text").alias("salt"), docs["text"])
    table = write_table(read_from.mapInArrow(
        read, "doc_id long, salt long, n_tokens long, posterior array<double>"),
        new_version_path(spark, "domain_posteriors"))

    def totals(steps: list[np.ndarray]) -> np.ndarray:
        """Expected tokens of each domain at the rates after ``steps``."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(names))
            for batch in batches:
                member = _members(batch, len(names))
                total += (batch.column("n_tokens").to_numpy() * _rates(member, steps, least)) @ member
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(names))), pa.array(total)],
                                             ["domain", "tokens"])

        rows = (table.select("n_tokens", "posterior").mapInArrow(add, "domain long, tokens double")
                .groupBy("domain").agg(F.sum("tokens").alias("tokens")).collect())
        found = np.zeros(len(names))
        for row in rows:
            found[row["domain"]] = row["tokens"]
        return found

    now = totals([])
    own = np.maximum(now, 1e-9 * max(now.sum(), 1))  # weighs the squares; makes 1 a safe step
    some = wanted > 0
    goal = wanted * (max((now[some] / wanted[some]).max(), now.sum()) if least >= 1 else now.sum())
    steps: list[np.ndarray] = []
    while len(steps) < STEPS and (abs(now - goal) > CLOSE * np.maximum(goal, 1)).any():
        steps.append((now - goal) / own)
        now = totals(steps)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = _rates(_members(batch, len(names)), steps, least)
            part = (batch.column("salt").to_numpy().view(np.uint64) >> np.uint64(11)) / 2.0**53
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "salt", "n_tokens", "posterior")),
                 pa.array(value), pa.array(np.floor(value + part).astype(np.int64))],
                ["doc_id", "salt", "n_tokens", "posterior", "rate", "copies"])

    return table.mapInArrow(rate, "doc_id long, salt long, n_tokens long, posterior array<double>, "
                                  "rate double, copies long")


def mix(docs: DataFrame, targets: dict[str, float], vocabulary_path: str,
        domain: str = "lang", least: float = 0.0) -> DataFrame:
    """``docs`` with each row as often as its copies say, columns unchanged.

    Rows that are equal in doc_id and text have equal copies.
    """
    rates = (domain_rates(docs, targets, vocabulary_path, domain, least).where("copies <> 1")
             .select(F.col("salt").alias("_salt"), F.col("copies").alias("_copies"))
             .dropDuplicates(["_salt"]))
    times = F.coalesce("_copies", F.lit(1)).cast("int")
    return (docs.withColumn("_salt", F.xxhash64("doc_id", "text")).join(rates, "_salt", "left")
            .where(times > 0)
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times)))
            .select(*docs.columns))
