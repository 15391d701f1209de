"""Find licence notices and texts inside documents.

Overlapping windows of each document are summed up by MinHash values; a template whose own window
shares one of them is a candidate, and counts as found if enough of its word shingles are in the
document. Everything is evaluated row by row with Spark's own functions: the scan shuffles nothing.

Windows of long templates have ``WINDOW + STEP`` shingles and start every ``STEP``. A copied window
of a template lies whole in one of them, so the two sets agree in at least
``WINDOW / (WINDOW + STEP)`` = 0.8 of their shingles. With four bands of one value each (the least
and the greatest hash in two orders), a template is a candidate with a probability of at least
``1 - 0.2 ** 4`` = 0.998 for every copied window, and longer templates have several. Shorter templates use windows of one shingle, whose MinHash is the shingle itself.
Templates of fewer words than a shingle are one shingle of all their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.llm.license_texts import LICENSE_PASSAGES, LICENSE_TEXTS

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.75
WINDOW, STEP = 32, 8
#: Templates travel inside the query, so their number is limited.
MAX_TEMPLATES = 1_000
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Flips the bits of the shingle hashes for their second order.
SECOND_ORDER = 0x1E3779B97F4A7C15


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of the sequences of ``words`` words in order; words are letters and digits in lower
    case. A text with fewer words has none."""
    return _bound(_words(text), lambda w: _hashes(w, _starts(F.size(w) - words + 1), words))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _hashes(w: Column, starts: Column, words: int) -> Column:
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(words)]))


def _starts(n: Column, by: int = 1) -> Column:
    """0, ``by``, 2 ``by`` ... below ``n``; empty if ``n`` isn't positive."""
    return F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)), F.lit(by)), lambda _: n > 0)


def window_values(h: Column, window: int, step: int) -> Column:
    """MinHash values of the windows of ``window`` shingles that start every ``step`` shingles of ``h``
    (the last ones are shorter). Windows are put together from blocks of ``step`` shingles."""

    def minima(h: Column, least) -> Column:
        blocks = F.transform(_starts(F.size(h), step), lambda i: least(F.slice(h, i + 1, step)))
        return _bound(blocks, lambda m: F.transform(_starts(F.size(m)), lambda i: least(F.slice(m, i + 1, window // step))))

    both = lambda h: F.concat(minima(h, F.array_min), minima(h, F.array_max))
    return F.concat(both(h), _bound(F.transform(h, lambda x: x.bitwiseXOR(F.lit(SECOND_ORDER))), both))


def license_templates(spark: SparkSession, texts=LICENSE_TEXTS, passages=LICENSE_PASSAGES) -> DataFrame:
    """Notices, and passages by which whole licence texts are known, with what those texts say of other licences."""
    rows = [(name, text, []) for name, text in texts] + [(name, text, list(mentions)) for name, text, mentions in passages]
    return spark.createDataFrame(rows, "license string, text string, mentions array<string>")


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """One row per document and licence found: ``doc_id, license, containment, shingles``.

    ``templates`` has ``license`` and ``text``, and may have several texts a licence; the best
    one counts. If all that was found of a licence is also part of another one's text, of which more was
    found, only the other is returned: versions of a licence share most of their words. An optional column ``mentions`` lists passages that
    belong to a template's text without being needed for a match, such as the names of other licences. ``containment`` is the share of the template's ``shingles`` that the document holds.
    Case, punctuation and line breaks don't matter. Null and empty texts hold nothing;
    templates of fewer than five words must be there word for word, and those without any are refused. Rows that repeat an id are scanned each.
    """
    spark = docs.sparkSession
    templates = license_templates(spark) if templates is None else templates
    # Whole windows of a template only: those at its end are shorter and match by chance.
    whole = F.slice("h", 1, F.size("h") - F.size("h") % STEP)
    windows = F.transform(F.sequence(F.lit(0), F.size(whole) - WINDOW, F.lit(STEP)), lambda i: window_values(F.slice(whole, i + 1, WINDOW), WINDOW, WINDOW))
    probes = F.when(F.size("h") < WINDOW, F.col("h")).otherwise(F.flatten(windows))
    n = F.size("words")

    def hashes(words: Column) -> Column:
        whole = F.array(F.xxhash64(*[F.get(words, F.lit(k)) for k in range(SHINGLE_WORDS - 1)]))
        few = F.when(F.size(words) > 0, whole).otherwise(F.array().cast("array<long>"))
        return F.when(F.size(words) >= SHINGLE_WORDS, _hashes(words, _starts(F.size(words) - SHINGLE_WORDS + 1), SHINGLE_WORDS)).otherwise(few)

    mentions = F.coalesce("mentions", F.array().cast("array<string>")) if "mentions" in templates.columns else F.array().cast("array<string>")
    known = templates.withColumn("words", _words(F.col("text"))).select(
        "license", hashes(F.col("words")).alias("h"), F.when(n < SHINGLE_WORDS, F.col("words")).alias("brief"),
        F.flatten(F.transform(mentions, lambda m: hashes(_words(m)))).alias("mentioned")
    ).select(
        "license", F.array_distinct("h").alias("set"), "mentioned", F.array_distinct(probes).alias("probes"), (F.size("h") < WINDOW).alias("short"), "brief").limit(MAX_TEMPLATES + 1).collect()
    if len(known) > MAX_TEMPLATES:
        raise ValueError(f"more than {MAX_TEMPLATES} templates; scan for them in several runs")
    if any(not t["set"] for t in known):
        raise ValueError("a template needs a word at least")
    empty = docs.select(F.col(id_col).alias("doc_id"), F.lit("").alias("license"), F.lit(0.0).alias("containment"), F.lit(0).alias("shingles")).limit(0)
    if not known:
        return empty
    notices = [v for t in known if t["short"] and not t["brief"] for v in t["probes"]]
    brief = [(t["brief"], t["set"][0]) for t in known if t["brief"]]
    texts = [v for t in known if not t["short"] for v in t["probes"]]
    longs = lambda values: F.array(*[F.lit(v) for v in values]).cast("array<long>")
    table = F.array(*[F.struct(
        F.lit(t["license"]).alias("license"), longs(t["set"]).alias("set"), longs(t["probes"]).alias("probes"),
        longs(t["mentioned"]).alias("mentioned")) for t in known])

    def verified(h: Column, hits: Column) -> Column:
        candidates = F.filter(table, lambda t: F.arrays_overlap(t["probes"], hits))
        shares = F.transform(candidates, lambda t: F.struct(
            t["license"].alias("license"), (F.size(F.array_intersect(t["set"], h)) / F.size(t["set"])).alias("containment"),
            F.size(t["set"]).alias("shingles"), F.array_intersect(F.concat(t["set"], t["mentioned"]), h).alias("held")))
        return F.filter(shares, lambda t: t["containment"] >= min_containment)

    def brief_hits(w: Column) -> Column:
        """Hashes of the brief templates in the words; only places with a template's first word are hashed."""
        starts = F.filter(_starts(F.size(w)), lambda i: F.get(w, i).isin(sorted({words[0] for words, _ in brief})))
        return _bound(starts, lambda at: F.concat(*[
            F.filter(_hashes(w, at, size), lambda x: x.isin([v for words, v in brief if len(words) == size]))
            for size in sorted({len(words) for words, _ in brief})]))

    def found(w: Column) -> Column:
        h = _hashes(w, _starts(F.size(w) - SHINGLE_WORDS + 1), SHINGLE_WORDS)
        if not brief:
            return _bound(h, lambda h: found_in(h, []))
        return _bound(F.struct(h.alias("h"), brief_hits(w).alias("brief")), lambda b: found_in(b["h"], [b["brief"]]))

    def found_in(h: Column, brief: list[Column]) -> Column:
        hits = brief + ([F.filter(h, lambda x: x.isin(notices))] if notices else [])
        hits += [F.filter(window_values(h, WINDOW + STEP, STEP), lambda x: x.isin(texts))] if texts else []
        return _bound(F.flatten(F.array(*hits)), lambda v: F.when(F.size(v) > 0, verified(F.concat(h, *brief), v)))

    def separate(matches: Column) -> Column:
        """Matches without those that another licence's match explains better."""
        found = lambda m: F.struct(F.size(m["held"]), m["containment"])
        own = F.filter(matches, lambda m: ~F.exists(matches, lambda o: (o["license"] != m["license"]) & (found(o) > found(m)) & (
            F.size(F.array_except(m["held"], o["held"])) == 0)))
        return F.transform(own, lambda m: F.struct(m["license"].alias("license"), m["containment"].alias("containment"), m["shingles"].alias("shingles")))

    def best(matches: Column) -> Column:
        """The best match of each licence."""
        return F.filter(matches, lambda m: ~F.exists(matches, lambda o: (o["license"] == m["license"]) & (
            F.struct(o["containment"], o["shingles"]) > F.struct(m["containment"], m["shingles"]))))

    # The outer form keeps Spark from testing the expression in a filter first, which would run it twice.
    match = F.explode_outer(F.array_distinct(_bound(_bound(_bound(_words(F.col(text_col)), found), separate), best))).alias("match")
    return docs.select(F.col(id_col).alias("doc_id"), match).where("match is not null").select("doc_id", "match.*")
