"""Personal data in texts: fixed rules, and identifiers found by their contexts.

E-mail and IP addresses, card and phone numbers follow fixed patterns. They are
also the seeds of a search for identifiers that no pattern describes, such as
customer or passport numbers. The words before a seed make a lexical context;
a context that keeps preceding known personal data is trusted, what else it
precedes gains trust in turn, and so do the other contexts of those values.
After a few passes over this graph, codes that follow a trusted context are
reported as kind ``identifier``.

Everything runs as Spark SQL expressions and joins. Positions count code
points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurecast.llm.tables import store

#: Possessive quantifiers and the checks for a run's start keep each search linear in the text's length.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for its search to be worth while.
HINTS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
KINDS = [*PATTERNS, "identifier"]
#: A code of letters and digits, parts joined by single signs, whose first digit comes within 32 characters.
CODE = r"(?<![A-Za-z0-9])(?=[A-Za-z+/_.-]{0,32}[0-9])[A-Za-z0-9]++(?:[+/_.-][A-Za-z0-9]++)*+"
#: The last two words before a match, with what separates them from it.
CONTEXT = r"(?:\p{L}++\P{L}{1,3})?(?<!\p{L})\p{L}++\P{L}{0,5}$"
SPANS = "array<struct<start:bigint,end:bigint,value:string,context:string>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "identifier":
        return F.length(digits) >= 4
    return F.lit(True)


def _pieces(df: DataFrame, text: str, kind: str, pattern: str, hint: str) -> DataFrame:
    """Add the matches of a kind and the text before each, and the text after the last, as arrays."""
    hit = F.col(text).rlike(hint)
    df = df.withColumn(f"{kind}_values", F.when(hit, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
                       .otherwise(F.array().cast("array<string>")))
    return df.withColumn(f"{kind}_between", F.when(F.size(f"{kind}_values") > 0, F.split(text, pattern, -1))
                         .otherwise(F.array(text)))


def _spans(kind: str) -> Column:
    """Start, end, value and context of each valid match."""
    steps = F.zip_with(F.slice(f"{kind}_between", F.lit(1), F.size(f"{kind}_values")), f"{kind}_values",
                       lambda before, value: F.struct(before.alias("before"), value.alias("value")))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["before"])
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"),
                        F.lower(F.regexp_extract(F.right(step["before"], F.lit(60)), CONTEXT, 0)).alias("context"))
        return F.struct(end.alias("at"), F.when(_valid(kind, step["value"]), F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).cast(SPANS).alias("found"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("found"))
    return F.aggregate(steps, start, add, lambda state: state["found"])


def _replaced(kind: str, by: Column | None) -> Column:
    """The text with each valid match replaced, by blanks of the same length if ``by`` is None."""
    def new(value: Column) -> Column:
        by_kind = F.repeat(F.lit(" "), F.length(value)) if by is None else by
        return F.when(value.isNull(), "").when(_valid(kind, value), by_kind).otherwise(value)

    # No match follows the last piece.
    return F.array_join(F.zip_with(f"{kind}_between", f"{kind}_values",
                                   lambda before, value: F.concat(before, new(value))), "")


def find_known(docs: DataFrame) -> DataFrame:
    """Add one column of spans for each fixed kind, and one of codes found elsewhere in the text."""
    df = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    df = df.withColumn("_rest", F.col("_text"))
    for kind, pattern in PATTERNS.items():
        df = _pieces(df, "_text", kind, pattern, HINTS[kind]).withColumn(kind, _spans(kind))
        df = df.drop(f"{kind}_values", f"{kind}_between")
        df = _pieces(df, "_rest", kind, pattern, HINTS[kind]).withColumn("_rest", _replaced(kind, None))
        df = df.drop(f"{kind}_values", f"{kind}_between")
    df = _pieces(df, "_rest", "identifier", CODE, "[0-9]").withColumn("identifier", _spans("identifier"))
    return df.drop("identifier_values", "identifier_between", "_rest", "_text")


def trusted_contexts(uses: DataFrame, passes: int = 3, support: int = 3, trust: float = 0.6) -> DataFrame:
    """Contexts that mostly precede personal data.

    ``uses`` holds (context, value, known). A context's score is the summed
    score of its distinct values over their number plus one; a known value
    scores 1, any other the best score among its contexts in the last pass. A
    context needs ``support`` known values of its own or by way of the graph,
    and a score of ``trust``.
    """
    graph = store(uses.where("context != ''").groupBy("context", "value").agg(F.max("known").alias("known")), "contexts")
    scores = None
    for _ in range(passes):
        values = graph.withColumn("score", F.col("known").cast("double"))
        if scores is not None:
            best = graph.where("not known").join(scores, "context").groupBy("value").agg(F.max("trust").alias("found"))
            values = graph.join(best, "value", "left").withColumn(
                "score", F.when(F.col("known"), 1.0).otherwise(F.coalesce("found", F.lit(0.0))))
        scores = store(values.groupBy("context").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("trust"), F.sum("score").alias("support"))
            .where(F.col("support") > 0), "context_scores")
    return scores.where((F.col("trust") >= trust) & (F.col("support") >= support)).select("context")


def _located(docs: DataFrame, own: Column) -> DataFrame:
    """One row per input row: ``own`` as column ``own``, and the spans of each of ``KINDS``."""
    rows = store(find_known(docs.select(own.alias("own"), F.xxhash64("doc_id", "text").alias("row_key"), "text"))
                 .drop("text"), "spans")
    uses = [rows.select(F.explode(kind).alias("span"), F.lit(kind != "identifier").alias("known")) for kind in KINDS]
    every = uses[0]
    for more in uses[1:]:
        every = every.unionByName(more)
    contexts = trusted_contexts(every.select("span.context", "span.value", "known"))
    found = store(rows.select("row_key", F.explode("identifier").alias("span")).distinct()
                  .join(contexts.withColumnRenamed("context", "trusted"), F.col("span.context") == F.col("trusted"), "left_semi")
                  .groupBy("row_key").agg(F.sort_array(F.collect_list("span")).alias("discovered")), "identifiers")
    return (rows.join(found, "row_key", "left")
            .withColumn("identifier", F.coalesce("discovered", F.array().cast(SPANS))).select("own", *KINDS))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every piece of personal data in every document.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row
    per input row: doc_id and, for each of ``KINDS``, an array of (start, end,
    value, context), in order. Null and empty texts have none; rows that repeat
    both doc_id and text get equal results.
    """
    return _located(docs, F.col("doc_id")).withColumnRenamed("own", "doc_id")


def listed(kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans, by kind and then by start, joined by commas."""
    def entries(kind: str) -> Column:
        return F.transform(kind, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))

    return F.array_join(F.concat(*map(entries, kinds)), ",")


def _cut(text: Column) -> Column:
    """The text with the spans of all kinds replaced by their kinds in brackets.

    Of spans that overlap, one inside another is gone with it; others leave
    both their kinds.
    """
    def named(place: int, kind: str) -> Column:
        return F.transform(kind, lambda span: F.struct(span["start"].alias("start"), F.lit(place).alias("place"),
                                                       span["end"].alias("end"), F.lit(f"[{kind}]").alias("by")))

    spans = F.array_sort(F.concat(*[named(place, kind) for place, kind in enumerate(KINDS)]))

    def add(state: Column, span: Column) -> Column:
        between = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        more = F.concat(state["pieces"], F.array(F.concat(between, span["by"])))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["end"] > state["at"], more).otherwise(state["pieces"]).alias("pieces"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("pieces"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, lambda state: F.concat(
        F.array_join(state["pieces"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.length(text))))).otherwise(text)


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets, keeping all rows and columns.

    ``docs`` needs doc_id and text. Everything that ``find_personal_data``
    reports goes, identifiers found by their contexts included. What then still
    follows a fixed pattern, such as a card number that stood right behind an
    address, goes too. Null texts stay null.
    """
    columns = docs.columns
    marked = _located(docs, F.struct(*columns)).withColumn("text", _cut(F.col("own.text"))).select(
        *[F.col("text") if name == "text" else F.col("own")[name].alias(name) for name in columns])
    for kind, pattern in PATTERNS.items():
        marked = _pieces(marked, "text", kind, pattern, HINTS[kind]).withColumn(
            "text", F.when(F.size(f"{kind}_values") > 0, _replaced(kind, F.lit(f"[{kind}]"))).otherwise(F.col("text")))
        marked = marked.select(*columns)
    return marked
