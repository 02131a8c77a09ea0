"""Personal data in texts: addresses, card and phone numbers, found and weighed in SQL alone.

Generators propose spans. Strict formats with a check of their own (e-mail addresses, IPv4
addresses, card numbers with a valid check digit, international phone numbers) are always
reported. Loose ones propose nearly everything that could be written differently: addresses
with "(at)" and "dot", IP addresses with brackets, card numbers with other separators, phone
numbers without a country code. Their spans may overlap. Gradient-boosted trees weigh each by
its format and the words before it; where several likely ones overlap, the likeliest stays.

The trees learn from written patterns of personal data and of what looks like it (dates, part
numbers, versions), filled with changing digits. A threshold calibrated on patterns they have
not seen selects what is reported. So a text gives the same spans in a table of any size.

Everything runs as built-in SQL functions and Spark's own machine learning library.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.common import quoted, stored

KINDS = ("email", "ip", "card", "phone")
# Each pattern starts where the plain format can start first, so no position is tried twice.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE_PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]| at | AT ) ?[A-Za-z0-9-]++"
    r"(?:(?:\.| ?(?:\(dot\)|\[dot\]| dot | DOT ) ?)[A-Za-z]{2,24}+)++",
    "ip": r"(?<![0-9])[0-9]{1,3}(?: ?(?:\[\.\]|\(\.\)|\[dot\]|\(dot\)| dot ) ?[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ ./_-]{1,3}[0-9]{4}){2}[ ./_-]{1,3}[0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9+(])\(?[0-9]{2,4}\)?[ ./-]{1,2}[0-9]{2,4}[ .-][0-9]{2,4}(?:[ .-][0-9]{2,4}){0,2}(?![0-9])",
}
# What every match of a pattern contains; texts without it are not searched.
HINTS = {
    "email": "@",
    "ip": "[.]",
    "card": "[0-9](?:[ -]?[0-9]){11}",
    "phone": "[+]",
}
LOOSE_HINTS = {
    "email": r"(?i)(?:@ |[(\[ ]at[)\] ] ?[a-z0-9-]+ ?(?:[.]|[(\[ ]dot))",
    "ip": r"[0-9] ?(?:[(\[]| dot )",
    "card": "[0-9]{4}[ ./_-]{1,3}[0-9]{4}[ ./_-]",
    "phone": "[0-9]{2}\\)?[ ./-]{1,2}[0-9]{2,4}[ .-][0-9]{2}",
}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
CONTEXT_LETTERS = 24
# What the trees learn from: per kind, loosely written personal data and look-alikes, each after
# the words it follows and a bar. Every # stands for a digit. All of them are made up.
PERSONAL = {
    "email": (
        "write to |jo.smith (at) mail (dot) org", "contact: |info[at]example[dot]com",
        "mail me, |ann at home dot net", "e-mail |kim## (at) example.com", "reach us: |desk AT ward DOT org",
        "by mail: |lee@ example.org", "|sales[at]shop.com", "questions to |team (at) site (dot) edu",
    ),
    "ip": (
        "server |10[.]##[.]4[.]1##", "host |192(.)168(.)#(.)##", "address |172[dot]16[dot]#[dot]9",
        "from |1## dot #3 dot 2# dot #", "blocked |8#[.]#1[.]1##[.]7", "|10[.]0[.]#[.]##",
    ),
    "card": (
        "my card |4###.####.####.####", "card number |5### / #### / #### / ####", "visa |4###_####_####_####",
        "credit card: |4### - #### - #### - ####", "paid with |3###.####.####.###", "account |5###/####/####/####",
    ),
    "phone": (
        "call |(2##) 555-####", "phone: |3##-555-####", "tel. |0## ### ## ##", "mobile |07## ### ###",
        "fax |0## / ### ####", "or |(4##) 555-####", "ring me at |5##.555.####", "|(3##) 555-####",
        "number is |6## 555 ####", "and |(7##) 555-####", "dial |0### ## ## ##", "text |2##-555-####",
    ),
}
LOOK_ALIKES = {
    "email": (
        "we met |her at noon. Then", "he was |home at last. They", "shop |open at nine. Come",
        "look |up at stars. So", "prices |start at five. Only", "the |two at once. And", "sat |down at table. We",
    ),
    "ip": ("see |12 [.] 4 [.] 5 [.] 6", "sum |9## dot 8## dot 7## dot 9##", "row |7##[.]8##[.]9##[.]6##"),
    "card": (
        "years |2#1#-201#-202#-201#", "part |0### / 1### / 2### / ##", "pages |1### - 1### - 1### - 1#",
        "table |10## 20## 30## 4###", "code |9###.0###.0###.#", "measured |1### 2### 3### 4#",
    ),
    "phone": (
        "on |20##-0#-1#", "dated |1#.0#.20##", "of |0#/1# 20## 1#", "from |19##-1#-2#", "version |1#.#4.##",
        "sizes |##-##-##", "score |1#-2#-1#", "rows |12 34 5#", "|20##-1#-0#", "isbn |978-#-##-####", "part |##-####-##",
        "values |1## 2## 3## 4##", "at |1#.3#.4#", "section |1#.1#.1#", "years |19## 19## 20##", "|10 20 30 4#",
    ),
}
EXAMPLES_PER_PATTERN = 40
TREES = 12
PRECISION = 0.95
FEATURES = (
    "kind",
    "digits",
    "groups",
    "first_group",
    "longest_group",
    "last_group",
    "brackets",
    "check_digit",
    "date_like",
    "octets",
    "spelled_out",
    "small_words",
    "after_number",
    "contact_words",
    "card_words",
    "counting_words",
)


def _found(text: Column, written: str, hint: str) -> Column:
    """Matches of a pattern with their offsets in code points, and the text before each.

    The pattern is preceded by a group for the text since the last match; the lengths of both
    groups add up to the offsets.
    """
    pattern = F.lit(rf"\G(?s)(.*?)({written})")
    gaps, hits = (F.regexp_extract_all(text, pattern, F.lit(i)) for i in (1, 2))
    pairs = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"))
    none = F.array().cast("array<struct<start:int,end:int,hit:string,before:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        span = F.struct(
            begin.alias("start"),
            end.alias("end"),
            pair["hit"].alias("hit"),
            F.right(pair["gap"], F.lit(CONTEXT_LETTERS)).alias("before"),
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(pairs, start, add, lambda done: done["spans"])
    return F.when(text.rlike(hint), spans).otherwise(none)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def has_check_digit(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, -place, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _passes(kind: str, hit: Column) -> Column:
    """Whether a match of a strict format holds up."""
    count = F.length(_digits(hit))
    if kind == "ip":
        return hit.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(count.between(12, 19), has_check_digit(_digits(hit))).otherwise(False)
    if kind == "phone":
        return count.between(9, 15)
    return F.lit(True)


def _base_spans(kind: str) -> Column:
    """The matches of a strict format that hold up, as (start, kind, end)."""
    number = F.lit(KINDS.index(kind)).alias("kind")
    return F.transform(
        F.filter(kind, lambda s: _passes(kind, s["hit"])),
        lambda s: F.struct(s["start"].alias("start"), number, s["end"].alias("end")),
    )


def _features(candidates: DataFrame) -> DataFrame:
    """Format features of ``hit`` and context features of ``before``, as a vector."""
    hit, before = F.col("hit"), F.lower("before")
    digits = _digits(hit)
    groups = F.filter(F.split(hit, "[^0-9]+"), lambda g: g != "")
    sizes = F.transform(groups, F.length)
    year = F.exists(groups, lambda g: g.rlike("^(?:19|20)[0-9]{2}$"))
    numbers = {
        "kind": F.col("kind"),
        "digits": F.length(digits),
        "groups": F.size(groups),
        "first_group": F.try_element_at(sizes, F.lit(1)),
        "longest_group": F.array_max(sizes),
        "last_group": F.try_element_at(sizes, F.lit(-1)),
        "brackets": hit.rlike(r"[(\[]").cast("int"),
        "check_digit": F.when(F.length(digits) > 0, has_check_digit(digits)).cast("int"),
        "date_like": year.cast("int"),
        "octets": F.forall(groups, lambda g: g.rlike(f"^{OCTET}$")).cast("int"),
        "spelled_out": hit.rlike(r"(?i)dot|[(\[]at|@").cast("int"),
        "small_words": hit.rlike(r"^[a-z]+ at ").cast("int"),
        "after_number": before.rlike(r"[0-9][^a-z]*$").cast("int"),
        "contact_words": before.rlike(r"phone|call|tel|mobile|fax|dial|ring|mail|contact|reach|write").cast("int"),
        "card_words": before.rlike(r"card|visa|credit|account|paid").cast("int"),
        "counting_words": before.rlike(r"version|date|page|isbn|part|year|row|table|section|score|size").cast("int"),
    }
    filled = {f"f_{n}": F.coalesce(c.cast("double"), F.lit(0.0)) for n, c in numbers.items()}
    return VectorAssembler(inputCols=[f"f_{n}" for n in FEATURES], outputCol="features").transform(
        candidates.withColumns(filled)
    )


def examples(spark: SparkSession) -> DataFrame:
    """The patterns of ``PERSONAL`` and ``LOOK_ALIKES``, each filled with digits several times.

    ``number`` counts the examples of a pattern and ``pattern`` the patterns.
    """
    patterns = [
        (number, kind, label, pattern)
        for label, written in ((0.0, LOOK_ALIKES), (1.0, PERSONAL))
        for kind, name in enumerate(KINDS)
        for number, pattern in enumerate(written[name])
    ]
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("pattern"), F.lit(k).alias("kind"), F.lit(y).alias("label"), F.lit(p).alias("written")
                )
                for n, k, y, p in patterns
            ]
        )
    )
    numbered = spark.range(EXAMPLES_PER_PATTERN).select(F.col("id").alias("number"), rows)
    digits = F.lpad(F.abs(F.xxhash64("number", "written")).cast("string"), 18, "7")
    filled = F.transform(
        F.split("written", ""),
        lambda c, i: F.when(c == "#", F.substr(digits, i % 18 + 1, F.lit(1))).otherwise(c),
    )
    halves = F.split(F.array_join(filled, ""), "[|]")
    return numbered.select(
        "number", "pattern", "kind", "label", halves[0].alias("before"), halves[1].alias("hit")
    )


def _weighed(loose: DataFrame) -> DataFrame:
    """The loose candidates that the trees find likely enough, with their ``chance``.

    One example in four sets the threshold: the lowest one at which ``PRECISION`` of the
    examples above it are real.
    """
    known = stored(_features(examples(loose.sparkSession)).select("number", "features", "label"), "examples")
    trees = GBTClassifier(maxIter=TREES, maxDepth=4, maxBins=24, seed=1).fit(known.filter("number % 4 > 0"))
    chance = vector_to_array("probability")[1]
    judged = trees.transform(known.filter("number % 4 = 0")).groupBy(F.floor(chance * 100).alias("percent"))
    threshold, real, seen = 1.0, 0.0, 0
    bins = judged.agg(F.sum("label").alias("real"), F.count("*").alias("all")).collect()
    for row in sorted(bins, key=lambda r: -r["percent"]):
        real, seen = real + row["real"], seen + row["all"]
        if real >= PRECISION * seen:
            threshold = row["percent"] / 100
    judged = trees.transform(_features(loose)).withColumn("chance", chance)
    return judged.filter(F.col("chance") >= max(threshold, 0.5)).select(*loose.columns, "chance")


def personal_data(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """All personal data found, per row of ``documents``.

    Returns ``id_column`` and two arrays of (``start``, ``kind``, ``end``), sorted by start and
    then in the order of ``KINDS``: ``base`` with the spans of the strict formats, and ``spans``
    with those the trees added as well. Offsets count code points; the end is exclusive.
    ``kind`` is a position in ``KINDS``. Null and empty texts have none.
    """
    text = F.coalesce(quoted(text_column), F.lit(""))
    strict = [_found(text, PATTERNS[kind], HINTS[kind]).alias(kind) for kind in KINDS]
    loose = [_found(text, LOOSE_PATTERNS[kind], LOOSE_HINTS[kind]).alias(f"loose_{kind}") for kind in KINDS]
    proposed = stored(
        documents.select(
            quoted(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), *strict, *loose
        ),
        "proposed-spans",
    )
    base = F.array_sort(F.concat(*[_base_spans(kind) for kind in KINDS]))
    rows = proposed.select("id", "row", base.alias("base"), *[f"loose_{kind}" for kind in KINDS])


    def of_kind(number: int) -> Column:
        kind = F.lit(number).alias("kind")
        return F.transform(f"loose_{KINDS[number]}", lambda s: F.struct(kind, s.alias("s")))

    every = F.concat(*[of_kind(i) for i in range(len(KINDS))])
    # A strict span is certain, so nothing that overlaps it is weighed.
    free = F.filter(
        every,
        lambda c: ~F.exists("base", lambda b: (b["start"] < c["s"]["end"]) & (b["end"] > c["s"]["start"])),
    )
    candidates = rows.select("row", F.inline(free)).select("row", "kind", "s.*")
    likely = _weighed(candidates).groupBy("row").agg(
        F.collect_list(F.struct("chance", "start", "kind", "end")).alias("likely")
    )

    def beaten(one: Column) -> Column:
        """Whether a likelier candidate overlaps; equal ones go by length, then by position."""

        def rank(c: Column) -> Column:
            return F.struct(c["chance"], c["end"] - c["start"], -c["start"], -c["kind"])

        return F.exists(
            "likely",
            lambda other: (other["start"] < one["end"]) & (other["end"] > one["start"]) & (rank(other) > rank(one)),
        )

    added = F.transform(
        F.filter("likely", lambda one: ~beaten(one)), lambda c: F.struct(c["start"], c["kind"], c["end"])
    )
    return rows.join(likely, "row", "left").select(
        F.col("id").alias(id_column),
        "base",
        F.when(F.col("likely").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", added))).alias("spans"),
    )


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in square brackets.

    Overlapping spans are replaced by the first one's kind.
    """
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def add(done: Column, span: Column) -> Column:
        kept = F.substr(text, done["at"] + 1, F.greatest(F.lit(0), span["start"] - done["at"]))
        name = F.when(span["start"] >= done["at"], names[span["kind"]]).otherwise("")
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.concat(done["done"], kept, name).alias("done"),
        )

    return F.aggregate(
        spans,
        start,
        add,
        lambda done: F.concat(done["done"], F.substr(text, done["at"] + 1, F.length(text))),
    )
