"""Find and remove personal data, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
A word can reveal one of them as well: if nearly all documents with the word hold
the same address, naming the word is naming its owner.  The corpus tells how much
a word discloses: the information it gives about the entity, ``log(p(e|w) /
p(e))``, as a share of all there is to know, ``log(1 / p(e))``.  Words above a
threshold are removed from all documents, also from those without the entity,
where they would still give it away.

Patterns use no repeated groups, so that long runs can't exhaust the matcher's
stack.  Dots and single separators that join parts are first turned into one
private character (JOIN), which keeps all positions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from billscope.sinks.tables import store_table

KINDS = ("email", "ip", "card", "phone", "term")
JOIN = "\ue000"
SPANS = "array<struct<kind:int,start:int,end:int,value:string>>"
_TERM = r"\p{L}{3,}"
#: A start inside a run can't match if the run's start didn't; not trying keeps long runs cheap.
_FRESH = r"(?:\G|(?<![{0}]))"
_LOCAL = rf"A-Za-z0-9._%+\-{JOIN}"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def in_pieces(items: Column) -> Column:
    """``items`` cut into about as many arrays as each has items.  Built-in arrays are
    copied whenever one grows, so long lists are put together from short ones."""
    return _once(F.ceil(F.sqrt(F.size(items) + 1)).cast("int"), lambda size: F.transform(
        F.sequence(F.lit(0), size - 1), lambda i: F.slice(items, i * size + 1, size)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def spans(text: Column, pattern: Column | str, kind: str) -> Column:
    """Leftmost matches that don't overlap: structs of ``kind`` number,
    ``start``, ``end`` (code points, exclusive) and ``value``, in order."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    values, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    number = F.lit(KINDS.index(kind))

    def add(found: Column, pair: Column) -> Column:
        start = found["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.array_append(found["all"], F.struct(
            number.alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))).alias("all"))

    def add_piece(found: Column, piece: Column) -> Column:
        own = F.aggregate(piece, F.struct(found["at"].alias("at"), F.array().cast(SPANS).alias("all")), add)
        return _once(own, lambda o: F.struct(o["at"].alias("at"), F.array_append(found["all"], o["all"]).alias("all")))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(values)), values, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("all"))
    return _once(pairs, lambda p: F.aggregate(in_pieces(p), none, add_piece, lambda found: F.flatten(found["all"])))


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, (2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int")).otherwise(d.cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def base_spans(text: Column) -> Column:
    """All spans of the four fixed kinds, by kind, then start."""
    own = F.translate(text, JOIN, "\ue001")
    none = F.array().cast(SPANS)
    dotted = F.regexp_replace(own, r"(?<=[A-Za-z0-9\-])\.(?=[A-Za-z0-9\-])", JOIN)
    joined = F.regexp_replace(own, r"(?<=[0-9])[ \-](?=[0-9])", JOIN)
    email = spans(dotted, _FRESH.format(_LOCAL) + rf"[{_LOCAL}]++@[A-Za-z0-9\-]+{JOIN}[A-Za-z0-9\-{JOIN}]+", "email")
    ip = F.filter(spans(own, _FRESH.format("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+", "ip"),
                  lambda s: s["value"].rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"))
    card = F.filter(spans(joined, f"[0-9{JOIN}]{{13,}}", "card"), lambda s: F.when(
        F.length(_digits(s["value"])).between(13, 19), _luhn(_digits(s["value"]))).otherwise(False))
    phone = F.filter(spans(own, r"\+[0-9][ ().0-9\-]+[0-9]", "phone"),
                     lambda s: F.length(_digits(s["value"])).between(9, 15))
    return F.concat(F.when(own.contains("@"), email).otherwise(none),
                    F.when(own.rlike(r"[0-9]\.[0-9]"), ip).otherwise(none),
                    F.when(own.rlike(r"[0-9][0-9 \-]{11,}[0-9]"), card).otherwise(none),
                    F.when(own.rlike(r"\+[0-9]"), phone).otherwise(none))


def disclosing_terms(documents: DataFrame, found: DataFrame, threshold: float = 0.95, least_texts: int = 3) -> DataFrame:
    """``doc_id`` and the ``terms`` in it that reveal an entity, whether or not
    the document holds the entity itself.

    ``found`` has ``doc_id``, ``text`` and ``base`` (its spans).  A term must
    occur with the entity in ``least_texts`` different texts, so that copies
    are no evidence.  How many documents hold a term is counted over all.
    """
    copies = found.where("size(base) > 0").withColumn("copy", F.xxhash64("text"))
    entity = F.explode(F.array_distinct(F.transform("base", lambda s: F.concat(s["kind"].cast("string"), F.lit(":"), s["value"]))))
    held = copies.select("copy", entity.alias("entity")).groupBy("entity", "copy").agg(F.count(F.lit(1)).alias("n"))
    shared = held.groupBy("entity").agg(F.sum("n").alias("entity_documents"), F.count(F.lit(1)).alias("texts")) \
        .where(F.col("texts") >= least_texts).drop("texts")
    held = store_table(held.join(shared, "entity"), "shared")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_TERM), F.lit(0)))
    # Only texts with a shared entity are cut into words, each once.
    near = copies.join(held.select("copy").distinct(), "copy", "left_semi").select("copy", F.explode(words).alias("term")).distinct()
    together = held.join(near, "copy").groupBy("entity", "term").agg(
        F.sum("n").alias("both"), F.count(F.lit(1)).alias("texts"), F.max("entity_documents").alias("entity_documents")) \
        .where(F.col("texts") >= least_texts)
    together = store_table(together, "pairs")
    # Counted before the join, so that tasks send one row per word, not one per document.
    everywhere = documents.select(F.explode(words).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("documents"))
    total = F.lit(float(max(documents.count(), 2)))
    gained = F.log(F.col("both") * total / (F.col("documents") * F.col("entity_documents")))
    telling = together.join(everywhere, "term").where(gained >= threshold * F.log(total / F.col("entity_documents"))) \
        .where(F.col("entity_documents") < total)
    # Stored, so that its size is known and a small table is sent to the documents, not their words to it.
    telling = store_table(telling.select("term").distinct(), "telling")
    return documents.select("doc_id", F.explode(words).alias("term")).join(telling, "term").groupBy("doc_id") \
        .agg(F.array_sort(F.collect_set("term")).alias("terms"))


def find_private_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``base`` and ``found``: the spans of the four fixed
    kinds, and those with disclosing terms added.  ``text`` is empty for null."""
    own = documents.withColumn("text", F.coalesce("text", F.lit("")))
    based = own.select("doc_id", "text", base_spans(F.col("text")).alias("base"))
    held = store_table(based.where("size(base) > 0"), "entities")
    terms = disclosing_terms(own, held)
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    none = F.array().cast(SPANS)
    base = F.coalesce("base", none)
    return own.join(held.select("doc_id", "base"), "doc_id", "left").join(terms, "doc_id", "left").withColumns({
        "base": base, "found": F.concat(base, F.when(F.col("terms").isNotNull(), spans(F.col("text"), pattern, "term")).otherwise(none))}) \
        .drop("terms")


def span_list(found: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def private_data_report(documents: DataFrame) -> DataFrame:
    """Counts and places of the personal data of every document: ``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` of the fixed kinds' span
    list, and ``spans``, the list with disclosing terms.  Null texts count as
    empty."""
    found = find_private_data(documents.select("doc_id", "text"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(4)]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.col("found")).alias("spans"))


def sanitise(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data replaced by its kind in
    angle brackets and disclosing terms removed.  Where spans overlap, the
    first one stands for all.  Texts without any, and null texts, stay as they
    are."""
    text, labels = F.col("text"), F.array(*[F.lit(f"<{k}>" if k != "term" else "") for k in KINDS])
    ordered = F.sort_array(F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def put(part: Column, first: Column) -> Callable[[Column, Column], Column]:
        """Adds the text before a span, taken from the part of the text that starts
        at ``first``, and the span's label."""
        return lambda done, s: F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], F.concat(
            done["out"], F.substring(part, done["at"] - first + 1, s["start"] - done["at"]), labels[s["kind"]])).otherwise(done["out"]).alias("out"))

    def put_piece(done: Column, piece: Column) -> Column:
        stop = F.greatest(done["at"], F.array_max(F.transform(piece, lambda s: s["end"])))
        return _once(F.struct(stop.alias("at"), F.substring(text, done["at"] + 1, stop - done["at"]).alias("part")), lambda p: F.struct(
            p["at"].alias("at"), F.array_append(done["out"], F.aggregate(piece, F.struct(done["at"].alias("at"), F.lit("").alias("out")), put(
                p["part"], done["at"]), lambda o: o["out"])).alias("out")))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    masked = _once(ordered, lambda o: F.aggregate(in_pieces(o), nothing, put_piece, lambda done: F.concat(
        F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text)))))
    hits = find_private_data(documents.select("doc_id", "text")).where("size(found) > 0").select("doc_id", masked.alias("masked"))
    return documents.join(hits, "doc_id", "left").withColumn("text", F.coalesce("masked", "text")).select(*documents.columns)
