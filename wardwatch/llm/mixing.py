"""Sampling documents so that sources, languages and topics reach target token shares.

Iterative proportional fitting (raking): the tokens of each combination of source, language
and topic are scaled to match one list of target shares after the other, again and again,
until all lists hold. The fitted tokens add up to a stated share of the corpus, and no
combination gets more than it has: one that would is kept whole, and the others are fitted
around it. A document is sampled with the fitted part of its combination as probability.
``mix_deviations`` reports how far the mix stays from the wanted shares for that reason.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.common import quoted, respread, stored

# A target is either shares by value, or an exponent: shares in proportion to the present
# ones raised to it. 1 keeps the present shares, 0 makes all values equal.
Target = Mapping[str, float] | float
TARGETS: dict[str, Target] = {"source": 0.8, "lang": 0.8, "topic": 1.0}
# The part of all tokens that is sampled.
KEPT_SHARE = 0.5
TOLERANCE = 0.001
MOST_SWEEPS = 60
BYTES_PER_TOKEN = 4


def topic_of(text: Column) -> Column:
    """A coarse topic read off the text's form: table, legal, note, symbols or prose."""
    length = F.length(text)
    bars = length - F.length(F.translate(text, "|", ""))
    plain = F.length(F.translate(text, "0123456789#$%&*+=<>{}[]\\/_~^", ""))
    return (
        F.when(text.isNull() | (length == 0), "none")
        .when(bars * 40 > length, "table")
        .when(F.lower(text).rlike("licen[sc]e|copyright|all rights reserved"), "legal")
        .when(plain * 10 < length * 9, "symbols")
        .when(length < 400, "note")
        .otherwise("prose")
    )


def _shares(cells: DataFrame, name: str, target: Target) -> DataFrame:
    """Present tokens of each value of ``name``, and the wanted ones in proportion.

    Values that a list of shares does not name keep their present proportions in what the
    list leaves over.
    """
    present = cells.groupBy(name).agg(F.sum("tokens").alias("present"))
    if not isinstance(target, Mapping):
        return present.withColumn("wanted", F.pow(F.col("present").cast("double"), F.lit(float(target))))
    listed = cells.sparkSession.createDataFrame(
        [(str(k), float(v)) for k, v in target.items()], f"`{name}` string, share double"
    )
    present = present.join(listed, name, "left")
    sums = present.agg(
        F.coalesce(F.sum("share"), F.lit(0.0)).alias("named"),
        F.coalesce(F.sum(F.when(F.col("share").isNull(), F.col("present"))), F.lit(0)).alias("other"),
    ).first()
    rest = max(0.0, 1.0 - sums["named"]) if sums["other"] else 0.0
    share = F.coalesce("share", F.col("present") * (rest / (sums["other"] or 1)))
    return present.select(name, "present", share.alias("wanted"))


def _limited(amounts: DataFrame, wanted: str, most: str, total: float) -> Column:
    """``wanted`` scaled to add up to ``total``, where no row gets more than ``most``."""
    factor, full = 0.0, F.lit(False)
    while True:
        sums = amounts.agg(
            F.sum(F.when(full, F.col(most)).otherwise(0)).alias("full"),
            F.sum(F.when(full, 0.0).otherwise(F.col(wanted))).alias("free"),
        ).first()
        following = (total - (sums["full"] or 0)) / sums["free"] if sums["free"] else factor
        if following <= factor * (1 + 1e-9):
            return F.least(F.col(wanted) * factor, F.col(most).cast("double"))
        factor = following
        full = F.col(wanted) * factor >= F.col(most)


def rake(cells: DataFrame, targets: Mapping[str, Target], kept_share: float = KEPT_SHARE) -> DataFrame:
    """``cells`` (one column per target, and ``tokens``) with the fitted tokens as ``fitted``.

    Stops when a full sweep changes no weight by more than ``TOLERANCE``. Targets that
    contradict each other have no fit; the last of them then holds after ``MOST_SWEEPS``, as
    far as the tokens at hand allow.
    """
    total = kept_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    wanted = {}
    for name, target in targets.items():
        shares = stored(_shares(cells, name, target), "mix-shares")
        limited = _limited(shares, "wanted", "present", total)
        wanted[name] = stored(shares.select(name, limited.alias("target")), "mix-targets")
    fitted = cells.withColumn("fitted", F.col("tokens") * F.lit(float(kept_share)))
    for _ in range(MOST_SWEEPS):
        fitted = fitted.withColumn("change", F.lit(0.0))
        for name, target in wanted.items():
            factors = (
                fitted.groupBy(name)
                .agg(F.sum("fitted").alias("now"))
                .join(target, name)
                .select(name, F.coalesce(F.try_divide("target", "now"), F.lit(1.0)).alias("factor"))
            )
            fitted = (
                fitted.join(respread(factors), name)
                .withColumn("next", F.least(F.col("fitted") * F.col("factor"), F.col("tokens").cast("double")))
                .withColumn(
                    "change",
                    F.greatest("change", F.abs(F.coalesce(F.try_divide("next", "fitted"), F.lit(1.0)) - 1)),
                )
                .drop("factor", "fitted")
                .withColumnRenamed("next", "fitted")
            )
        fitted = stored(fitted, "mix-weights")
        if (fitted.agg(F.max("change")).first()[0] or 0) <= TOLERANCE:
            break
    return fitted.drop("change").withColumn("fitted", _limited(fitted, "fitted", "tokens", total))


def _placed(documents: DataFrame, targets: Mapping[str, Target], text_column: str) -> dict[str, Column]:
    """The combination each document belongs to, and its tokens."""
    text = quoted(text_column)
    known = set(documents.columns)
    values = {
        name: F.coalesce(
            (topic_of(text) if name == "topic" and name not in known else quoted(name)).cast("string"),
            F.lit("(none)"),
        )
        for name in targets
    }
    size = F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN)
    return values | {"tokens": F.greatest(F.lit(1), size).cast("long")}


def _draw(id_column: str, text_column: str, seed: int) -> Column:
    """A number from 0 to 1 for each document, from its id or, without one, its text."""
    key = F.when(quoted(id_column).isNull(), F.xxhash64(quoted(text_column), F.lit(seed)))
    key = key.otherwise(F.xxhash64(quoted(id_column), F.lit(seed)))
    return F.pmod(key, F.lit(1 << 52)) / float(1 << 52)


def _rates(rows: DataFrame, targets: Mapping[str, Target], kept_share: float) -> DataFrame:
    """The sampling probability of each combination."""
    names = list(targets)
    cells = stored(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "mix-cells")
    rate = F.col("fitted") / F.col("tokens")
    return stored(rake(cells, targets, kept_share).select(*names, rate.alias("probability")), "mix-rates")


def mixing_weights(
    documents: DataFrame,
    targets: Mapping[str, Target] = TARGETS,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
    kept_share: float = KEPT_SHARE,
) -> DataFrame:
    """The sampling decision on every document.

    Returns ``id_column``, one column per target, ``tokens`` (estimated from the bytes of the
    text, 1 at least), ``weight`` (relative to the corpus average), ``probability`` (at most 1;
    ``kept_share`` on average over all tokens) and ``sampled``. A null value of a target column
    is a value of its own, ``(none)``. ``topic`` is derived from the text unless the
    documents have such a column. The decision depends on ``seed`` and the id alone (the text
    where the id is null), so a repeated run samples the same documents.
    """
    names = list(targets)
    placed = _placed(documents, targets, text_column)
    rows = stored(
        documents.select(
            quoted(id_column).alias("__id"),
            *[value.alias(name) for name, value in placed.items()],
            _draw(id_column, text_column, seed).alias("__draw"),
        ),
        "mix-rows",
    )
    return rows.join(_rates(rows, targets, kept_share), names).select(
        F.col("__id").alias(id_column),
        *names,
        "tokens",
        (F.col("probability") / kept_share).alias("weight"),
        "probability",
        (F.col("__draw") < F.col("probability")).alias("sampled"),
    )


def mix_deviations(weights: DataFrame, targets: Mapping[str, Target] = TARGETS) -> DataFrame:
    """Wanted and expected token shares of every target value, from ``mixing_weights``.

    Returns ``target``, ``value``, ``wanted`` and ``expected``. They differ where a value has
    too few tokens for its share, and where targets contradict each other.
    """
    names = list(targets)
    cells = stored(
        weights.groupBy(*names).agg(
            F.sum("tokens").alias("tokens"), F.sum(F.col("tokens") * F.col("probability")).alias("kept")
        ),
        "mix-kept",
    )
    kept = cells.agg(F.sum("kept")).first()[0] or 1.0
    found = None
    for name, target in targets.items():
        shares = _shares(cells, name, target)
        wanted = shares.agg(F.sum("wanted")).first()[0] or 1.0
        part = shares.join(cells.groupBy(name).agg(F.sum("kept").alias("kept")), name).select(
            F.lit(name).alias("target"),
            F.col(name).alias("value"),
            (F.col("wanted") / wanted).alias("wanted"),
            (F.col("kept") / kept).alias("expected"),
        )
        found = part if found is None else found.union(part)
    return found


def mixed_sample(
    documents: DataFrame,
    targets: Mapping[str, Target] = TARGETS,
    seed: int = 0,
    kept_share: float = KEPT_SHARE,
) -> DataFrame:
    """The sampled documents, in their own columns; each row is decided on by itself."""
    placed = _placed(documents, targets, "text")
    rates = _rates(documents.select(*[v.alias(n) for n, v in placed.items()]), targets, kept_share)
    keys = {f"__mix_{name}": placed[name] for name in targets}
    renamed = rates.select(*[quoted(n).alias(f"__mix_{n}") for n in targets], F.col("probability").alias("__rate"))
    return (
        documents.withColumns(keys)
        .join(respread(renamed), list(keys))
        .filter(_draw("doc_id", "text", seed) < F.col("__rate"))
        .select(*map(quoted, documents.columns))
    )
